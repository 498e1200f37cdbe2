-- The left-closed 1,000 ms bins that hold the hover mean and median.
WITH s AS (
    SELECT avg(hover_duration) AS mean, quantile_cont(hover_duration, 0.5) AS median
    FROM game_events WHERE event_name IN ('object_hover', 'map_hover')
),
v AS (SELECT 'mean' AS statistic, mean AS value FROM s UNION ALL SELECT 'median', median FROM s),
b AS (
    SELECT statistic, value,
           CASE WHEN value IS NULL THEN NULL WHEN value < 0 THEN -1 ELSE least(CAST(floor(value / 1000) AS INTEGER), 50) END AS bin
    FROM v
)
SELECT statistic, value, bin,
       CASE WHEN bin BETWEEN 0 AND 49 THEN CAST(bin * 1000 AS VARCHAR) || '-' || CAST((bin + 1) * 1000 AS VARCHAR) END AS label
FROM b
