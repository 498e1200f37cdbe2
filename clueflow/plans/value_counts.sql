-- Frequency, share and rank of every non-null value of the categorical columns and level.
WITH long AS (
    SELECT 'event_name' AS column_name, event_name AS value FROM game_events UNION ALL
    SELECT 'name', name FROM game_events UNION ALL
    SELECT 'fqid', fqid FROM game_events UNION ALL
    SELECT 'room_fqid', room_fqid FROM game_events UNION ALL
    SELECT 'text_fqid', text_fqid FROM game_events UNION ALL
    SELECT 'level_group', level_group FROM game_events UNION ALL
    SELECT 'level', CAST(level AS VARCHAR) FROM game_events
),
counts AS (SELECT column_name, value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, count,
       count / sum(count) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS INTEGER) AS rank
FROM counts
