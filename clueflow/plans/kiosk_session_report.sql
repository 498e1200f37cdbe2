-- Sessions with over 10x the median session's distinct events or an elapsed span over 7 days.
WITH ev AS (SELECT DISTINCT session_id, event_index, elapsed_time, level, level_group, received_at FROM game_events),
s AS (
    SELECT session_id, count(*) AS events,
           (max(elapsed_time) - min(elapsed_time)) / 3600000.0 AS span_hours,
           count(DISTINCT level) AS levels, count(DISTINCT level_group) AS level_groups,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM ev GROUP BY session_id
),
m AS (SELECT quantile_cont(events, 0.5) AS median, sum(events) AS total FROM s)
SELECT session_id, events, events / total AS share_of_events, events / median AS events_vs_median,
       span_hours, levels, level_groups, first_received, last_received,
       CASE WHEN events > 10 * median AND span_hours > 168 THEN 'events and span'
            WHEN events > 10 * median THEN 'events' ELSE 'span' END AS reason
FROM s, m
WHERE events > 10 * median OR span_hours > 168
