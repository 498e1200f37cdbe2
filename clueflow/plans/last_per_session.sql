-- Each session's last position, level, level group, last non-null ids and distinct events.
WITH ev AS (SELECT DISTINCT * FROM game_events)
SELECT session_id, max(event_index) AS last_event_index,
       arg_max(level, event_index) AS last_level, arg_max(level_group, event_index) AS last_level_group,
       arg_max(fqid, event_index) FILTER (WHERE fqid IS NOT NULL) AS last_fqid,
       arg_max(text_fqid, event_index) FILTER (WHERE text_fqid IS NOT NULL) AS last_text_fqid,
       count(*) AS events
FROM ev GROUP BY session_id
