-- Continuous columns of distinct events capped at their own interpolated 99th percentile.
WITH ev AS (SELECT DISTINCT * FROM game_events),
cap AS (
    SELECT quantile_cont(elapsed_time, 0.99) AS elapsed_time, quantile_cont(room_coor_x, 0.99) AS room_coor_x,
           quantile_cont(room_coor_y, 0.99) AS room_coor_y, quantile_cont(screen_coor_x, 0.99) AS screen_coor_x,
           quantile_cont(screen_coor_y, 0.99) AS screen_coor_y, quantile_cont(hover_duration, 0.99) AS hover_duration
    FROM ev
)
SELECT ev.session_id, ev.event_index,
       CASE WHEN ev.elapsed_time > cap.elapsed_time THEN cap.elapsed_time ELSE CAST(ev.elapsed_time AS DOUBLE) END AS elapsed_time,
       CASE WHEN ev.room_coor_x > cap.room_coor_x THEN cap.room_coor_x ELSE ev.room_coor_x END AS room_coor_x,
       CASE WHEN ev.room_coor_y > cap.room_coor_y THEN cap.room_coor_y ELSE ev.room_coor_y END AS room_coor_y,
       CASE WHEN ev.screen_coor_x > cap.screen_coor_x THEN cap.screen_coor_x ELSE ev.screen_coor_x END AS screen_coor_x,
       CASE WHEN ev.screen_coor_y > cap.screen_coor_y THEN cap.screen_coor_y ELSE ev.screen_coor_y END AS screen_coor_y,
       CASE WHEN ev.hover_duration > cap.hover_duration THEN cap.hover_duration ELSE ev.hover_duration END AS hover_duration
FROM ev, cap
