-- Sessions ranked by key, fold = rank mod 10.
WITH s AS (SELECT DISTINCT session_id FROM game_events)
SELECT session_id, CAST((row_number() OVER (ORDER BY session_id) - 1) % 10 AS INTEGER) AS fold FROM s
