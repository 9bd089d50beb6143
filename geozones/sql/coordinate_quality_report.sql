-- Visible node versions by first coordinate problem.
WITH c AS (
  SELECT element_id, CASE
    WHEN lat IS NULL OR lon IS NULL THEN 'null'
    WHEN isnan(lat) OR isnan(lon) THEN 'nan'
    WHEN NOT (lat BETWEEN -90 AND 90) THEN 'lat_out_of_range'
    WHEN NOT (lon BETWEEN -180 AND 180) THEN 'lon_out_of_range'
    ELSE 'ok' END AS problem
  FROM osm_elements WHERE element_type = 'node' AND visible
)
SELECT problem, count(*) AS n_rows, count(DISTINCT element_id) AS n_elements FROM c GROUP BY problem
