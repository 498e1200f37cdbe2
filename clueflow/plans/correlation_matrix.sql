-- Pearson correlation of every ordered pair of numeric columns over rows where both are present.
WITH long AS (
    SELECT row_number() OVER () AS r, * FROM (
        SELECT CAST(elapsed_time AS DOUBLE) AS elapsed_time, CAST(level AS DOUBLE) AS level, page,
               room_coor_x, room_coor_y, screen_coor_x, screen_coor_y, hover_duration,
               CAST(fullscreen AS DOUBLE) AS fullscreen, CAST(hq AS DOUBLE) AS hq, CAST(music AS DOUBLE) AS music
        FROM game_events)
),
u AS (UNPIVOT long ON COLUMNS(* EXCLUDE (r)) INTO NAME c VALUE x),
p AS (
    SELECT a.c AS col_a, b.c AS col_b, count(*) AS n, corr(a.x, b.x) AS corr,
           min(a.x) = max(a.x) OR min(b.x) = max(b.x) AS flat
    FROM u a JOIN u b ON a.r = b.r
    GROUP BY a.c, b.c
),
names AS (
    SELECT unnest(['elapsed_time', 'level', 'page', 'room_coor_x', 'room_coor_y', 'screen_coor_x',
                   'screen_coor_y', 'hover_duration', 'fullscreen', 'hq', 'music']) AS c
)
SELECT a.c AS col_a, b.c AS col_b, coalesce(p.n, 0) AS n,
       CASE WHEN p.n < 2 OR p.flat THEN NULL ELSE p.corr END AS corr
FROM names a CROSS JOIN names b LEFT JOIN p ON p.col_a = a.c AND p.col_b = b.c
