-- Numeric columns of distinct events with nulls replaced by the column's interpolated median.
WITH ev AS (SELECT DISTINCT * FROM game_events),
m AS (
    SELECT quantile_cont(elapsed_time, 0.5) AS elapsed_time, quantile_cont(level, 0.5) AS level,
           quantile_cont(page, 0.5) AS page, quantile_cont(room_coor_x, 0.5) AS room_coor_x,
           quantile_cont(room_coor_y, 0.5) AS room_coor_y, quantile_cont(screen_coor_x, 0.5) AS screen_coor_x,
           quantile_cont(screen_coor_y, 0.5) AS screen_coor_y, quantile_cont(hover_duration, 0.5) AS hover_duration
    FROM ev
)
SELECT ev.session_id, ev.event_index,
       CAST(coalesce(ev.elapsed_time, m.elapsed_time) AS DOUBLE) AS elapsed_time,
       CAST(coalesce(ev.level, m.level) AS DOUBLE) AS level,
       coalesce(ev.page, m.page) AS page,
       coalesce(ev.room_coor_x, m.room_coor_x) AS room_coor_x,
       coalesce(ev.room_coor_y, m.room_coor_y) AS room_coor_y,
       coalesce(ev.screen_coor_x, m.screen_coor_x) AS screen_coor_x,
       coalesce(ev.screen_coor_y, m.screen_coor_y) AS screen_coor_y,
       coalesce(ev.hover_duration, m.hover_duration) AS hover_duration
FROM ev, m
