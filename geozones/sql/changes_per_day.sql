-- Daily editing volume by action.
WITH m AS (SELECT * FROM node_changes QUALIFY row_number() OVER (PARTITION BY change_seq) = 1)
SELECT CAST(timezone('UTC', edited_at) AS DATE) AS day, action, count(*) AS n_changes,
  count(DISTINCT (element_type, element_id)) AS n_elements, count(DISTINCT uid) AS n_editors
FROM m GROUP BY ALL
