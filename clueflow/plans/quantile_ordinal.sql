-- Left-closed decile ordinal of each numeric value; edges within 1e-8 of their predecessor removed.
WITH ev AS (SELECT DISTINCT * FROM game_events),
long AS (
    SELECT session_id, event_index, 'elapsed_time' AS c, CAST(elapsed_time AS DOUBLE) AS x FROM ev UNION ALL
    SELECT session_id, event_index, 'level', CAST(level AS DOUBLE) FROM ev UNION ALL
    SELECT session_id, event_index, 'page', page FROM ev UNION ALL
    SELECT session_id, event_index, 'room_coor_x', room_coor_x FROM ev UNION ALL
    SELECT session_id, event_index, 'room_coor_y', room_coor_y FROM ev UNION ALL
    SELECT session_id, event_index, 'screen_coor_x', screen_coor_x FROM ev UNION ALL
    SELECT session_id, event_index, 'screen_coor_y', screen_coor_y FROM ev UNION ALL
    SELECT session_id, event_index, 'hover_duration', hover_duration FROM ev
),
q AS (
    SELECT c, quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS e FROM long GROUP BY c
),
kept AS (
    SELECT c, list_filter(e, lambda v, i: i = 1 OR v - e[i - 1] > 1e-8) AS e FROM q
),
binned AS (
    SELECT l.session_id, l.event_index, l.c,
           CASE WHEN l.x IS NULL THEN NULL
                ELSE CAST(len(list_filter(e[2:len(e) - 1], lambda v: v <= l.x)) AS INTEGER) END AS b
    FROM long l JOIN kept USING (c)
)
SELECT session_id, event_index,
       max(b) FILTER (WHERE c = 'elapsed_time') AS elapsed_time_ord,
       max(b) FILTER (WHERE c = 'level') AS level_ord,
       max(b) FILTER (WHERE c = 'page') AS page_ord,
       max(b) FILTER (WHERE c = 'room_coor_x') AS room_coor_x_ord,
       max(b) FILTER (WHERE c = 'room_coor_y') AS room_coor_y_ord,
       max(b) FILTER (WHERE c = 'screen_coor_x') AS screen_coor_x_ord,
       max(b) FILTER (WHERE c = 'screen_coor_y') AS screen_coor_y_ord,
       max(b) FILTER (WHERE c = 'hover_duration') AS hover_duration_ord
FROM binned GROUP BY session_id, event_index
