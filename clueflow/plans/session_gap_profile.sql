-- Per session: backward steps, hour-long pauses, next-day resumes, largest step and span of elapsed_time.
WITH ev AS (SELECT DISTINCT session_id, event_index, elapsed_time FROM game_events),
st AS (
    SELECT session_id, elapsed_time,
           ((make_date(2000 + CAST(substr(CAST(session_id AS VARCHAR), 1, 2) AS INTEGER),
                       CAST(substr(CAST(session_id AS VARCHAR), 3, 2) AS INTEGER),
                       CAST(substr(CAST(session_id AS VARCHAR), 5, 2) AS INTEGER)) - DATE '1970-01-01') * 24
            + CAST(substr(CAST(session_id AS VARCHAR), 7, 2) AS BIGINT)) * 3600000 AS start_ms,
           lag(elapsed_time) OVER (PARTITION BY session_id ORDER BY event_index) AS prev
    FROM ev
),
s AS (
    SELECT session_id, elapsed_time, prev, elapsed_time - prev AS step,
           floor((start_ms + elapsed_time) / 86400000.0) AS day,
           floor((start_ms + prev) / 86400000.0) AS prev_day
    FROM st
)
SELECT session_id,
       count(*) AS events,
       count(*) FILTER (WHERE step < 0) AS negative_steps,
       count(*) FILTER (WHERE step > 3600000) AS hour_gaps,
       count(*) FILTER (WHERE day > prev_day) AS next_day_resumes,
       max(step) AS largest_step_ms,
       coalesce(sum(step) FILTER (WHERE step > 3600000), 0) AS hour_gap_ms,
       max(elapsed_time) - min(elapsed_time) AS span_ms
FROM s
GROUP BY session_id
