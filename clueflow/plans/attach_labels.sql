-- Event sessions' clean labels with the routed level group.
WITH parsed AS (
    SELECT regexp_extract(session_id, '^\s*([0-9]+)_[qQ]([0-9]+)\s*$', 1) AS s,
           regexp_extract(session_id, '^\s*([0-9]+)_[qQ]([0-9]+)\s*$', 2) AS qs, correct
    FROM question_labels
),
usable AS (
    SELECT TRY_CAST(s AS BIGINT) AS session_id, TRY_CAST(qs AS INTEGER) AS q, correct FROM parsed
    WHERE s <> '' AND correct IN (0, 1)
),
clean AS (
    SELECT session_id, q, min(correct) AS correct FROM usable
    WHERE session_id IS NOT NULL AND q BETWEEN 1 AND 18
    GROUP BY session_id, q HAVING min(correct) = max(correct)
)
SELECT c.session_id, CAST(c.q AS INTEGER) AS q, g.level_group, CAST(c.correct AS INTEGER) AS correct
FROM clean c
JOIN level_groups g ON c.q BETWEEN g.first_q AND g.last_q
WHERE c.session_id IN (SELECT session_id FROM game_events)
