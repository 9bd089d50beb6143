-- Per-editor message volume in the change feed.
WITH m AS (SELECT * FROM node_changes QUALIFY row_number() OVER (PARTITION BY change_seq) = 1)
SELECT uid, count(*) AS n_changes, count(DISTINCT (element_type, element_id)) AS n_elements,
  count(DISTINCT changeset_id) AS n_changesets, count(DISTINCT user_name) AS n_names,
  min(edited_at) AS first_edit, max(edited_at) AS last_edit,
  count(*) / (SELECT count(*) FROM m) AS share
FROM m GROUP BY uid
