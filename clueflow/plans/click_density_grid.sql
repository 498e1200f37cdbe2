-- Clicks counted in a 30 x 30 equal-width screen grid (non-empty cells).
WITH c AS (
    SELECT screen_coor_x AS x, screen_coor_y AS y FROM game_events
    WHERE screen_coor_x IS NOT NULL AND screen_coor_y IS NOT NULL AND NOT isnan(screen_coor_x) AND NOT isnan(screen_coor_y)
),
e AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM c)
SELECT CAST(CASE WHEN xh = xl THEN 0 ELSE least(floor((x - xl) / ((xh - xl) / 30)), 29) END AS INTEGER) AS bin_x,
       CAST(CASE WHEN yh = yl THEN 0 ELSE least(floor((y - yl) / ((yh - yl) / 30)), 29) END AS INTEGER) AS bin_y,
       count(*) AS count
FROM c, e GROUP BY ALL
