-- Tag key usage on current nodes.
WITH latest AS (
  SELECT element_type, element_id, version, visible, lat, lon, node_refs, tags, edited_at FROM osm_elements
  QUALIFY row_number() OVER (PARTITION BY element_type, element_id ORDER BY version DESC, source_file ASC) = 1
), current AS (SELECT * FROM latest WHERE visible),
pairs AS (
  SELECT element_id, t.key AS key, t.value AS value FROM (
    SELECT element_id, unnest(tags) AS t FROM current WHERE element_type = 'node' AND tags IS NOT NULL)
),
per_value AS (SELECT key, value, count(*) AS n FROM pairs GROUP BY key, value)
SELECT key AS tag_key, sum(n)::BIGINT AS n_nodes, count(value) AS n_values,
  arg_min(value, (-n, value)) AS top_value
FROM per_value GROUP BY key
