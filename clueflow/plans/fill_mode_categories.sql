-- Categorical columns of distinct events with nulls replaced by the commonest value (smallest on ties).
WITH ev AS (SELECT DISTINCT * FROM game_events),
long AS (
    SELECT 'event_name' AS c, event_name AS v FROM ev UNION ALL
    SELECT 'name', name FROM ev UNION ALL
    SELECT 'fqid', fqid FROM ev UNION ALL
    SELECT 'room_fqid', room_fqid FROM ev UNION ALL
    SELECT 'text_fqid', text_fqid FROM ev
),
counts AS (SELECT c, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY c, v),
modes AS (SELECT c, arg_min(v, (-n, v)) AS v FROM counts GROUP BY c)
SELECT session_id, event_index,
       coalesce(event_name, (SELECT v FROM modes WHERE c = 'event_name')) AS event_name,
       coalesce(name, (SELECT v FROM modes WHERE c = 'name')) AS name,
       coalesce(fqid, (SELECT v FROM modes WHERE c = 'fqid')) AS fqid,
       coalesce(room_fqid, (SELECT v FROM modes WHERE c = 'room_fqid')) AS room_fqid,
       coalesce(text_fqid, (SELECT v FROM modes WHERE c = 'text_fqid')) AS text_fqid
FROM ev
