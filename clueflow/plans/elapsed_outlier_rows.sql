-- Events (all rows) whose elapsed time is strictly above its interpolated 99th percentile.
WITH cap AS (SELECT quantile_cont(elapsed_time, 0.99) AS cap FROM game_events)
SELECT session_id, event_index, level_group, elapsed_time, cap
FROM game_events, cap
WHERE elapsed_time > cap
