-- count, mean, sample std, min, interpolated quartiles and max of each numeric column.
WITH long AS (
    SELECT 'elapsed_time' AS column_name, CAST(elapsed_time AS DOUBLE) AS x FROM game_events UNION ALL
    SELECT 'level', CAST(level AS DOUBLE) FROM game_events UNION ALL
    SELECT 'page', page FROM game_events UNION ALL
    SELECT 'room_coor_x', room_coor_x FROM game_events UNION ALL
    SELECT 'room_coor_y', room_coor_y FROM game_events UNION ALL
    SELECT 'screen_coor_x', screen_coor_x FROM game_events UNION ALL
    SELECT 'screen_coor_y', screen_coor_y FROM game_events UNION ALL
    SELECT 'hover_duration', hover_duration FROM game_events
)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM long GROUP BY column_name
