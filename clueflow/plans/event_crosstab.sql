-- Distinct events per session and event name, 0 for names the session never produced.
WITH ev AS (SELECT DISTINCT * FROM game_events),
c AS (SELECT session_id, event_name, count(*) AS events FROM ev GROUP BY ALL)
SELECT s.session_id, n.event_name, coalesce(c.events, 0) AS events
FROM (SELECT DISTINCT session_id FROM ev) s CROSS JOIN (SELECT DISTINCT event_name FROM ev) n
LEFT JOIN c ON c.session_id = s.session_id AND c.event_name = n.event_name
