WITH d AS (SELECT DISTINCT session_id, event_index, level, elapsed_time FROM game_events),
g AS (
    SELECT *, coalesce(lead(elapsed_time) OVER w - elapsed_time, 0) AS ms, lead(event_index) OVER w IS NULL AS final
    FROM d WINDOW w AS (PARTITION BY session_id ORDER BY event_index)
),
v AS (SELECT session_id, level, sum(ms) AS ms, count(*) AS n, bool_or(final) AS ended FROM g GROUP BY ALL)
SELECT level, count(*) AS sessions, count(*) FILTER (ended) AS stopped, sum(n)::BIGINT AS events,
       quantile_cont(ms::DOUBLE, 0.5) AS median_ms, quantile_cont(ms::DOUBLE, 0.9) AS p90_ms
FROM v GROUP BY level
