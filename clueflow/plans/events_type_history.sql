WITH d AS (SELECT DISTINCT session_id, event_index, event_name, elapsed_time, hover_duration FROM game_events),
types AS (SELECT list(t ORDER BY t) AS names FROM (SELECT DISTINCT event_name AS t FROM game_events)),
h AS (
    SELECT session_id, event_index, elapsed_time,
           CASE WHEN NOT isnan(hover_duration) THEN hover_duration END AS hover,
           list(event_name) OVER s AS every,
           list(event_name) OVER b AS earlier
    FROM d
    WINDOW s AS (PARTITION BY session_id),
           b AS (PARTITION BY session_id ORDER BY event_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT session_id, event_index,
       list_transform(names, lambda t: len(list_filter(every, lambda x: x = t))) AS session_counts,
       list_transform(names, lambda t: len(list_filter(coalesce(earlier, []), lambda x: x = t))) AS earlier_counts,
       avg(elapsed_time) OVER b AS earlier_avg_elapsed_time,
       max(hover) OVER b AS earlier_max_hover_duration
FROM h, types
WINDOW b AS (PARTITION BY session_id ORDER BY event_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
