-- Share of each categorical value among the column's non-null values, on distinct events.
WITH ev AS (SELECT DISTINCT * FROM game_events)
SELECT session_id, event_index,
       CASE WHEN event_name IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY event_name) / count(event_name) OVER () END AS event_name_freq,
       CASE WHEN name IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY name) / count(name) OVER () END AS name_freq,
       CASE WHEN fqid IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY fqid) / count(fqid) OVER () END AS fqid_freq,
       CASE WHEN room_fqid IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY room_fqid) / count(room_fqid) OVER () END AS room_fqid_freq,
       CASE WHEN text_fqid IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY text_fqid) / count(text_fqid) OVER () END AS text_fqid_freq
FROM ev
