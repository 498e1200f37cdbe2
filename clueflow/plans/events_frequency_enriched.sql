-- Filled distinct events with value frequencies, session statistics and interaction products.
WITH ev AS (SELECT DISTINCT * FROM game_events),
m AS (
    SELECT quantile_cont(elapsed_time, 0.5) AS elapsed_time, quantile_cont(level, 0.5) AS level,
           quantile_cont(page, 0.5) AS page, quantile_cont(room_coor_x, 0.5) AS room_coor_x,
           quantile_cont(room_coor_y, 0.5) AS room_coor_y, quantile_cont(screen_coor_x, 0.5) AS screen_coor_x,
           quantile_cont(screen_coor_y, 0.5) AS screen_coor_y, quantile_cont(hover_duration, 0.5) AS hover_duration
    FROM ev
),
long AS (
    SELECT 'event_name' AS c, event_name AS v FROM ev UNION ALL SELECT 'name', name FROM ev UNION ALL
    SELECT 'fqid', fqid FROM ev UNION ALL SELECT 'room_fqid', room_fqid FROM ev UNION ALL
    SELECT 'text_fqid', text_fqid FROM ev
),
counts AS (SELECT c, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY c, v),
modes AS (SELECT c, arg_min(v, (-n, v)) AS v FROM counts GROUP BY c),
f AS (
    SELECT ev.session_id, ev.event_index,
           coalesce(ev.event_name, (SELECT v FROM modes WHERE c = 'event_name')) AS event_name,
           coalesce(ev.name, (SELECT v FROM modes WHERE c = 'name')) AS name,
           coalesce(ev.fqid, (SELECT v FROM modes WHERE c = 'fqid')) AS fqid,
           coalesce(ev.room_fqid, (SELECT v FROM modes WHERE c = 'room_fqid')) AS room_fqid,
           coalesce(ev.text_fqid, (SELECT v FROM modes WHERE c = 'text_fqid')) AS text_fqid,
           CAST(coalesce(ev.elapsed_time, m.elapsed_time) AS DOUBLE) AS elapsed_time,
           CAST(coalesce(ev.level, m.level) AS DOUBLE) AS level,
           coalesce(ev.page, m.page) AS page, coalesce(ev.room_coor_x, m.room_coor_x) AS room_coor_x,
           coalesce(ev.room_coor_y, m.room_coor_y) AS room_coor_y, coalesce(ev.screen_coor_x, m.screen_coor_x) AS screen_coor_x,
           coalesce(ev.screen_coor_y, m.screen_coor_y) AS screen_coor_y, coalesce(ev.hover_duration, m.hover_duration) AS hover_duration
    FROM ev, m
)
SELECT session_id, event_index,
       count(*) OVER (PARTITION BY event_name) / count(event_name) OVER () AS event_name_freq,
       count(*) OVER (PARTITION BY name) / count(name) OVER () AS name_freq,
       count(*) OVER (PARTITION BY fqid) / count(fqid) OVER () AS fqid_freq,
       count(*) OVER (PARTITION BY room_fqid) / count(room_fqid) OVER () AS room_fqid_freq,
       count(*) OVER (PARTITION BY text_fqid) / count(text_fqid) OVER () AS text_fqid_freq,
       avg(elapsed_time) OVER s AS elapsed_time_mean, sum(elapsed_time) OVER s AS elapsed_time_sum, stddev_samp(elapsed_time) OVER s AS elapsed_time_std,
       avg(level) OVER s AS level_mean, sum(level) OVER s AS level_sum, stddev_samp(level) OVER s AS level_std,
       avg(page) OVER s AS page_mean, sum(page) OVER s AS page_sum, stddev_samp(page) OVER s AS page_std,
       avg(room_coor_x) OVER s AS room_coor_x_mean, sum(room_coor_x) OVER s AS room_coor_x_sum, stddev_samp(room_coor_x) OVER s AS room_coor_x_std,
       avg(room_coor_y) OVER s AS room_coor_y_mean, sum(room_coor_y) OVER s AS room_coor_y_sum, stddev_samp(room_coor_y) OVER s AS room_coor_y_std,
       avg(screen_coor_x) OVER s AS screen_coor_x_mean, sum(screen_coor_x) OVER s AS screen_coor_x_sum, stddev_samp(screen_coor_x) OVER s AS screen_coor_x_std,
       avg(screen_coor_y) OVER s AS screen_coor_y_mean, sum(screen_coor_y) OVER s AS screen_coor_y_sum, stddev_samp(screen_coor_y) OVER s AS screen_coor_y_std,
       avg(hover_duration) OVER s AS hover_duration_mean, sum(hover_duration) OVER s AS hover_duration_sum, stddev_samp(hover_duration) OVER s AS hover_duration_std,
       screen_coor_x * screen_coor_y AS screen_coor_interaction, level * page AS level_page_interaction
FROM f
WINDOW s AS (PARTITION BY session_id)
