-- The first floor(0.8 n) sessions by key train, the rest validate.
WITH s AS (SELECT DISTINCT session_id FROM game_events),
r AS (SELECT session_id, row_number() OVER (ORDER BY session_id) - 1 AS pos, count(*) OVER () AS n FROM s)
SELECT session_id, CASE WHEN pos < floor(n * 0.8) THEN 'train' ELSE 'valid' END AS split FROM r
