-- Messages that arrived after their hourly window closed (one hour allowed).
WITH m AS (SELECT * FROM node_changes QUALIFY row_number() OVER (PARTITION BY change_seq) = 1)
SELECT change_seq, action, element_id, edited_at, received_at,
  (epoch_us(received_at) - epoch_us(edited_at)) / 1e6 AS delay_s
FROM m WHERE epoch_us(received_at) > (epoch_us(edited_at) // 3600000000) * 3600000000 + 2 * 3600000000
