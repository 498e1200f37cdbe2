-- Sequence-model loader: -1 for missing positions, page and hover; elapsed time capped at its p99.
WITH cap AS (SELECT quantile_cont(elapsed_time, 0.99) AS cap FROM game_events)
SELECT session_id, event_index, event_name, level, level_group,
       CASE WHEN elapsed_time > cap THEN cap ELSE CAST(elapsed_time AS DOUBLE) END AS elapsed_time,
       coalesce(page, -1) AS page,
       coalesce(room_coor_x, -1) AS room_coor_x, coalesce(room_coor_y, -1) AS room_coor_y,
       coalesce(screen_coor_x, -1) AS screen_coor_x, coalesce(screen_coor_y, -1) AS screen_coor_y,
       coalesce(hover_duration, -1) AS hover_duration
FROM game_events, cap
