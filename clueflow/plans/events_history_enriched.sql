-- Distinct events with codes, session statistics, conditional counts and time since the previous event.
WITH ev AS (SELECT DISTINCT * FROM game_events),
codes AS (
    SELECT c, v, CAST(row_number() OVER (PARTITION BY c ORDER BY v ASC NULLS LAST) - 1 AS INTEGER) AS code FROM (
        SELECT DISTINCT 'event_name' AS c, event_name AS v FROM ev UNION
        SELECT DISTINCT 'name', name FROM ev UNION
        SELECT DISTINCT 'fqid', fqid FROM ev UNION
        SELECT DISTINCT 'room_fqid', room_fqid FROM ev UNION
        SELECT DISTINCT 'text_fqid', text_fqid FROM ev)
),
nulls AS (SELECT c, count(v) AS code FROM codes GROUP BY c)
SELECT session_id, event_index,
       coalesce((SELECT code FROM codes WHERE c = 'event_name' AND v = ev.event_name), (SELECT code FROM nulls WHERE c = 'event_name')) AS event_name_code,
       coalesce((SELECT code FROM codes WHERE c = 'name' AND v = ev.name), (SELECT code FROM nulls WHERE c = 'name')) AS name_code,
       coalesce((SELECT code FROM codes WHERE c = 'fqid' AND v = ev.fqid), (SELECT code FROM nulls WHERE c = 'fqid')) AS fqid_code,
       coalesce((SELECT code FROM codes WHERE c = 'room_fqid' AND v = ev.room_fqid), (SELECT code FROM nulls WHERE c = 'room_fqid')) AS room_fqid_code,
       coalesce((SELECT code FROM codes WHERE c = 'text_fqid' AND v = ev.text_fqid), (SELECT code FROM nulls WHERE c = 'text_fqid')) AS text_fqid_code,
       avg(elapsed_time) OVER s AS avg_elapsed_time,
       max(hover_duration) OVER s AS max_hover_duration,
       (SELECT count(DISTINCT e2.level) FROM ev e2 WHERE e2.session_id = ev.session_id) AS unique_levels_count,
       CASE WHEN event_name = 'navigate_click' THEN count(*) FILTER (WHERE event_name = 'navigate_click') OVER s END AS navigate_click_count,
       CASE WHEN fullscreen = 1 THEN count(*) FILTER (WHERE fullscreen = 1) OVER s END AS fullscreen_event_count,
       CASE WHEN music = 1 THEN count(*) FILTER (WHERE music = 1) OVER s END AS music_event_count,
       elapsed_time - lag(elapsed_time) OVER (PARTITION BY session_id ORDER BY event_index) AS time_since_last_event
FROM ev
WINDOW s AS (PARTITION BY session_id)
