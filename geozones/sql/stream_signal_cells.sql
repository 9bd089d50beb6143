-- Hourly counts per zoom-12 cell of new or edited signals that arrived in time.
WITH m AS (SELECT * FROM node_changes QUALIFY row_number() OVER (PARTITION BY change_seq) = 1),
w AS (
  SELECT *, (epoch_us(edited_at) // 3600000000) * 3600000000 AS ws FROM m
  WHERE element_type = 'node' AND action IN ('create', 'modify')
    AND coalesce(list_contains(list_transform(tags, lambda t: t.key = 'highway' AND t.value = 'traffic_signals'), true), false)
    AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT make_timestamp(ws) AS window_start, CAST(least(greatest(floor((lon + 180.0) / 360.0 * 4096), 0), 4096 - 1) AS INTEGER) AS x, CAST(least(greatest(floor((1.0 - ln(tan(radians(least(greatest(lat, -85.0511), 85.0511))) + 1.0 / cos(radians(least(greatest(lat, -85.0511), 85.0511)))) / pi()) / 2.0 * 4096), 0), 4096 - 1) AS INTEGER) AS y, count(*) AS n_changes
FROM w WHERE epoch_us(received_at) <= ws + 2 * 3600000000
GROUP BY ALL
