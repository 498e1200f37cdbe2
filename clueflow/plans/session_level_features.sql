-- Basic segment features: distinct counts, means and sample stds per session and level group.
WITH ev AS (
    SELECT DISTINCT * FROM game_events
),
clean AS (
    SELECT session_id, level_group, event_name, name, fqid, room_fqid, text_fqid,
           CAST(elapsed_time AS DOUBLE) AS elapsed_time,
           CAST(level AS DOUBLE) AS level,
           CASE WHEN isnan(page) THEN NULL ELSE page END AS page,
           CASE WHEN isnan(room_coor_x) THEN NULL ELSE room_coor_x END AS room_coor_x,
           CASE WHEN isnan(room_coor_y) THEN NULL ELSE room_coor_y END AS room_coor_y,
           CASE WHEN isnan(screen_coor_x) THEN NULL ELSE screen_coor_x END AS screen_coor_x,
           CASE WHEN isnan(screen_coor_y) THEN NULL ELSE screen_coor_y END AS screen_coor_y,
           CASE WHEN isnan(hover_duration) THEN NULL ELSE hover_duration END AS hover_duration
    FROM ev
),
seg AS (
    SELECT session_id, level_group,
           count(DISTINCT event_name) AS event_name_nunique,
           count(DISTINCT name) AS name_nunique,
           count(DISTINCT fqid) AS fqid_nunique,
           count(DISTINCT room_fqid) AS room_fqid_nunique,
           count(DISTINCT text_fqid) AS text_fqid_nunique,
           avg(elapsed_time) AS elapsed_time, avg(level) AS level, avg(page) AS page,
           avg(room_coor_x) AS room_coor_x, avg(room_coor_y) AS room_coor_y,
           avg(screen_coor_x) AS screen_coor_x, avg(screen_coor_y) AS screen_coor_y,
           avg(hover_duration) AS hover_duration,
           stddev_samp(elapsed_time) AS elapsed_time_std, stddev_samp(level) AS level_std,
           stddev_samp(page) AS page_std, stddev_samp(room_coor_x) AS room_coor_x_std,
           stddev_samp(room_coor_y) AS room_coor_y_std, stddev_samp(screen_coor_x) AS screen_coor_x_std,
           stddev_samp(screen_coor_y) AS screen_coor_y_std, stddev_samp(hover_duration) AS hover_duration_std
    FROM clean
    GROUP BY session_id, level_group
),
grid AS (
    SELECT s.session_id, g.level_group
    FROM (SELECT DISTINCT session_id FROM ev) s,
         (VALUES ('0-4'), ('5-12'), ('13-22')) g(level_group)
)
SELECT grid.session_id, grid.level_group,
       coalesce(seg.event_name_nunique, 0) AS event_name_nunique,
       coalesce(seg.name_nunique, 0) AS name_nunique,
       coalesce(seg.fqid_nunique, 0) AS fqid_nunique,
       coalesce(seg.room_fqid_nunique, 0) AS room_fqid_nunique,
       coalesce(seg.text_fqid_nunique, 0) AS text_fqid_nunique,
       coalesce(seg.elapsed_time, -1) AS elapsed_time, coalesce(seg.level, -1) AS level,
       coalesce(seg.page, -1) AS page, coalesce(seg.room_coor_x, -1) AS room_coor_x,
       coalesce(seg.room_coor_y, -1) AS room_coor_y, coalesce(seg.screen_coor_x, -1) AS screen_coor_x,
       coalesce(seg.screen_coor_y, -1) AS screen_coor_y, coalesce(seg.hover_duration, -1) AS hover_duration,
       coalesce(seg.elapsed_time_std, -1) AS elapsed_time_std, coalesce(seg.level_std, -1) AS level_std,
       coalesce(seg.page_std, -1) AS page_std, coalesce(seg.room_coor_x_std, -1) AS room_coor_x_std,
       coalesce(seg.room_coor_y_std, -1) AS room_coor_y_std,
       coalesce(seg.screen_coor_x_std, -1) AS screen_coor_x_std,
       coalesce(seg.screen_coor_y_std, -1) AS screen_coor_y_std,
       coalesce(seg.hover_duration_std, -1) AS hover_duration_std
FROM grid LEFT JOIN seg USING (session_id, level_group)
