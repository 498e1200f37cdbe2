-- Distinct events per level group by how late they were received (event time = session hour + elapsed).
WITH ev AS (SELECT DISTINCT session_id, event_index, level_group, elapsed_time, received_at FROM game_events),
t AS (
    SELECT level_group,
           (epoch_us(received_at) / 1000.0
            - (((make_date(2000 + CAST(substr(CAST(session_id AS VARCHAR), 1, 2) AS INTEGER),
                           CAST(substr(CAST(session_id AS VARCHAR), 3, 2) AS INTEGER),
                           CAST(substr(CAST(session_id AS VARCHAR), 5, 2) AS INTEGER)) - DATE '1970-01-01') * 24
                + CAST(substr(CAST(session_id AS VARCHAR), 7, 2) AS BIGINT)) * 3600000 + elapsed_time)) / 3600000.0 AS lag_h
    FROM ev
),
b AS (
    SELECT level_group, CASE WHEN lag_h < 2 THEN 'on_time' WHEN lag_h < 24 THEN 'hours' ELSE 'days' END AS bucket, lag_h FROM t
),
c AS (SELECT level_group, bucket, count(*) AS events, max(lag_h) AS max_lag_hours FROM b GROUP BY ALL)
SELECT level_group, bucket, events, events / sum(events) OVER (PARTITION BY level_group) AS share, max_lag_hours FROM c
