-- Sorted vocabulary of each categorical column with 0-based codes; null last where present.
WITH long AS (
    SELECT 'event_name' AS column_name, event_name AS value FROM game_events UNION ALL
    SELECT 'name', name FROM game_events UNION ALL
    SELECT 'fqid', fqid FROM game_events UNION ALL
    SELECT 'room_fqid', room_fqid FROM game_events UNION ALL
    SELECT 'text_fqid', text_fqid FROM game_events
),
vocab AS (SELECT DISTINCT column_name, value FROM long)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS LAST) - 1 AS INTEGER) AS code
FROM vocab
