-- The 28 binned-recipe features per session and level group, in long form.
WITH ev AS (SELECT DISTINCT * FROM game_events),
c AS (
    SELECT session_id, level_group, event_name, name, fqid, room_fqid, text_fqid,
           CAST(elapsed_time AS DOUBLE) AS elapsed_time, CAST(level AS DOUBLE) AS level, page,
           room_coor_x, room_coor_y, screen_coor_x, screen_coor_y, hover_duration,
           sqrt(screen_coor_x * screen_coor_x + screen_coor_y * screen_coor_y) AS d
    FROM ev
),
flat AS (
    SELECT min(elapsed_time) IS NULL OR min(elapsed_time) = max(elapsed_time) AS f_elapsed_time,
           min(room_coor_x) IS NULL OR min(room_coor_x) = max(room_coor_x) AS f_room_coor_x,
           min(room_coor_y) IS NULL OR min(room_coor_y) = max(room_coor_y) AS f_room_coor_y,
           min(screen_coor_x) IS NULL OR min(screen_coor_x) = max(screen_coor_x) AS f_screen_coor_x,
           min(screen_coor_y) IS NULL OR min(screen_coor_y) = max(screen_coor_y) AS f_screen_coor_y,
           min(hover_duration) IS NULL OR min(hover_duration) = max(hover_duration) AS f_hover_duration
    FROM c
),
hov AS (SELECT session_id, coalesce(sum(hover_duration), 0) AS total FROM c GROUP BY session_id),
seg AS (
    SELECT session_id, level_group,
           count(DISTINCT event_name) AS event_name_nunique, count(DISTINCT name) AS name_nunique,
           count(DISTINCT fqid) AS fqid_nunique, count(DISTINCT room_fqid) AS room_fqid_nunique,
           count(DISTINCT text_fqid) AS text_fqid_nunique,
           avg(elapsed_time) AS elapsed_time_mean, avg(level) AS level_mean, avg(page) AS page_mean,
           avg(room_coor_x) AS room_coor_x_mean, avg(room_coor_y) AS room_coor_y_mean,
           avg(screen_coor_x) AS screen_coor_x_mean, avg(screen_coor_y) AS screen_coor_y_mean,
           avg(hover_duration) AS hover_duration_mean,
           stddev_samp(elapsed_time) AS elapsed_time_std, stddev_samp(room_coor_x) AS room_coor_x_std,
           stddev_samp(room_coor_y) AS room_coor_y_std, stddev_samp(screen_coor_x) AS screen_coor_x_std,
           stddev_samp(screen_coor_y) AS screen_coor_y_std, stddev_samp(hover_duration) AS hover_duration_std,
           count(elapsed_time) AS elapsed_time_bin_count, count(room_coor_x) AS room_coor_x_bin_count,
           count(room_coor_y) AS room_coor_y_bin_count, count(screen_coor_x) AS screen_coor_x_bin_count,
           count(screen_coor_y) AS screen_coor_y_bin_count, count(hover_duration) AS hover_duration_bin_count,
           trunc(avg(d)) AS screen_coor_mean, stddev_samp(d) AS screen_coor_std
    FROM c GROUP BY session_id, level_group
),
grid AS (
    SELECT s.session_id, g.level_group FROM (SELECT DISTINCT session_id FROM ev) s,
           (VALUES ('0-4'), ('5-12'), ('13-22')) g(level_group)
),
wide AS (
    SELECT grid.session_id, grid.level_group, seg.session_id IS NOT NULL AS present, seg.*, hov.total, flat.*
    FROM grid LEFT JOIN seg USING (session_id, level_group) LEFT JOIN hov ON hov.session_id = grid.session_id, flat
),
long AS (
    UNPIVOT (
        SELECT session_id, level_group,
               CAST(coalesce(event_name_nunique, 0) AS DOUBLE) AS event_name_nunique,
               CAST(coalesce(name_nunique, 0) AS DOUBLE) AS name_nunique,
               CAST(coalesce(fqid_nunique, 0) AS DOUBLE) AS fqid_nunique,
               CAST(coalesce(room_fqid_nunique, 0) AS DOUBLE) AS room_fqid_nunique,
               CAST(coalesce(text_fqid_nunique, 0) AS DOUBLE) AS text_fqid_nunique,
               coalesce(elapsed_time_mean, -1) AS elapsed_time_mean, coalesce(level_mean, -1) AS level_mean,
               coalesce(page_mean, -1) AS page_mean, coalesce(room_coor_x_mean, -1) AS room_coor_x_mean,
               coalesce(room_coor_y_mean, -1) AS room_coor_y_mean, coalesce(screen_coor_x_mean, -1) AS screen_coor_x_mean,
               coalesce(screen_coor_y_mean, -1) AS screen_coor_y_mean, coalesce(hover_duration_mean, -1) AS hover_duration_mean,
               coalesce(elapsed_time_std, -1) AS elapsed_time_std, coalesce(room_coor_x_std, -1) AS room_coor_x_std,
               coalesce(room_coor_y_std, -1) AS room_coor_y_std, coalesce(screen_coor_x_std, -1) AS screen_coor_x_std,
               coalesce(screen_coor_y_std, -1) AS screen_coor_y_std, coalesce(hover_duration_std, -1) AS hover_duration_std,
               CAST(CASE WHEN f_elapsed_time THEN 0 ELSE coalesce(elapsed_time_bin_count, 0) END AS DOUBLE) AS elapsed_time_bin_count,
               CAST(CASE WHEN f_room_coor_x THEN 0 ELSE coalesce(room_coor_x_bin_count, 0) END AS DOUBLE) AS room_coor_x_bin_count,
               CAST(CASE WHEN f_room_coor_y THEN 0 ELSE coalesce(room_coor_y_bin_count, 0) END AS DOUBLE) AS room_coor_y_bin_count,
               CAST(CASE WHEN f_screen_coor_x THEN 0 ELSE coalesce(screen_coor_x_bin_count, 0) END AS DOUBLE) AS screen_coor_x_bin_count,
               CAST(CASE WHEN f_screen_coor_y THEN 0 ELSE coalesce(screen_coor_y_bin_count, 0) END AS DOUBLE) AS screen_coor_y_bin_count,
               CAST(CASE WHEN f_hover_duration THEN 0 ELSE coalesce(hover_duration_bin_count, 0) END AS DOUBLE) AS hover_duration_bin_count,
               coalesce(screen_coor_mean, -1) AS screen_coor_mean, coalesce(screen_coor_std, -1) AS screen_coor_std,
               CASE WHEN present THEN total ELSE -1 END AS total_hover_duration_mean
        FROM wide
    ) ON COLUMNS(* EXCLUDE (session_id, level_group)) INTO NAME feature VALUE value
)
SELECT session_id, level_group, feature, value FROM long
