-- Right-closed quartile bin of each continuous value; repeated edges dropped.
WITH ev AS (SELECT DISTINCT * FROM game_events),
long AS (
    SELECT session_id, event_index, 'elapsed_time' AS c, CAST(elapsed_time AS DOUBLE) AS x FROM ev UNION ALL
    SELECT session_id, event_index, 'room_coor_x', room_coor_x FROM ev UNION ALL
    SELECT session_id, event_index, 'room_coor_y', room_coor_y FROM ev UNION ALL
    SELECT session_id, event_index, 'screen_coor_x', screen_coor_x FROM ev UNION ALL
    SELECT session_id, event_index, 'screen_coor_y', screen_coor_y FROM ev UNION ALL
    SELECT session_id, event_index, 'hover_duration', hover_duration FROM ev
),
edges AS (
    SELECT c, list_distinct(quantile_cont(x, [0.0, 0.25, 0.5, 0.75, 1.0])) AS e FROM long GROUP BY c
),
inner_edges AS (
    SELECT c, list_sort(e) AS e FROM edges
),
binned AS (
    SELECT l.session_id, l.event_index, l.c,
           CASE WHEN l.x IS NULL THEN NULL
                ELSE CAST(len(list_filter(e[2:len(e) - 1], lambda v: v < l.x)) AS INTEGER) END AS b
    FROM long l JOIN inner_edges USING (c)
)
SELECT session_id, event_index,
       max(b) FILTER (WHERE c = 'elapsed_time') AS elapsed_time_bin,
       max(b) FILTER (WHERE c = 'room_coor_x') AS room_coor_x_bin,
       max(b) FILTER (WHERE c = 'room_coor_y') AS room_coor_y_bin,
       max(b) FILTER (WHERE c = 'screen_coor_x') AS screen_coor_x_bin,
       max(b) FILTER (WHERE c = 'screen_coor_y') AS screen_coor_y_bin,
       max(b) FILTER (WHERE c = 'hover_duration') AS hover_duration_bin
FROM binned GROUP BY session_id, event_index
