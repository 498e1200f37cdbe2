-- Hover rows, present hover durations, and their mean and interpolated median.
SELECT count(*) AS hover_rows, count(hover_duration) AS n, avg(hover_duration) AS mean,
       quantile_cont(hover_duration, 0.5) AS median
FROM game_events WHERE event_name IN ('object_hover', 'map_hover')
