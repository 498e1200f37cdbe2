-- Equal-width histograms from min to max: screen coordinates and elapsed time (30 bins), elapsed time (100).
WITH long AS (
    SELECT 'screen_coor_x' AS column_name, 30 AS bins, screen_coor_x AS x FROM game_events UNION ALL
    SELECT 'screen_coor_y', 30, screen_coor_y FROM game_events UNION ALL
    SELECT 'elapsed_time', 30, CAST(elapsed_time AS DOUBLE) FROM game_events UNION ALL
    SELECT 'elapsed_time', 100, CAST(elapsed_time AS DOUBLE) FROM game_events
),
e AS (SELECT column_name, bins, min(x) AS lo, max(x) AS hi FROM long WHERE x IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT column_name, bins, CAST(i.range AS INTEGER) AS bin, lo, hi,
           lo + i.range * ((hi - lo) / bins) AS "left", lo + (i.range + 1) * ((hi - lo) / bins) AS "right"
    FROM e, range(100) i WHERE i.range < bins
),
b AS (
    SELECT l.column_name, l.bins,
           CAST(CASE WHEN e.hi = e.lo THEN 0 ELSE least(floor((l.x - e.lo) / ((e.hi - e.lo) / l.bins)), l.bins - 1) END AS INTEGER) AS bin
    FROM long l JOIN e USING (column_name, bins) WHERE l.x IS NOT NULL
)
SELECT g.column_name, CAST(g.bins AS INTEGER) AS bins, g.bin, g."left", g."right", count(b.bin) AS count
FROM grid g LEFT JOIN b USING (column_name, bins, bin)
GROUP BY g.column_name, g.bins, g.bin, g."left", g."right"
