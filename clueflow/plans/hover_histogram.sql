-- Hover durations in right-closed 1,000 ms bins from 0 to 50,000 ms, empty bins kept.
WITH h AS (
    SELECT CAST(ceil(hover_duration / 1000) - 1 AS INTEGER) AS bin
    FROM game_events
    WHERE event_name IN ('object_hover', 'map_hover') AND hover_duration > 0 AND hover_duration <= 50000
),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50))
SELECT bins.bin, CAST(bins.bin * 1000 AS BIGINT) AS lo, CAST((bins.bin + 1) * 1000 AS BIGINT) AS hi,
       count(h.bin) AS count
FROM bins LEFT JOIN h USING (bin) GROUP BY bins.bin
