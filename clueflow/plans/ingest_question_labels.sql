-- Clean labels: valid keys parsed exactly, null answers dropped, conflicting keys removed, repeats once.
WITH parsed AS (
    SELECT regexp_extract(session_id, '^\s*([0-9]+)_[qQ]([0-9]+)\s*$', 1) AS s,
           regexp_extract(session_id, '^\s*([0-9]+)_[qQ]([0-9]+)\s*$', 2) AS qs, correct
    FROM question_labels
),
usable AS (
    SELECT TRY_CAST(s AS BIGINT) AS session_id, TRY_CAST(qs AS INTEGER) AS q, correct FROM parsed
    WHERE s <> '' AND correct IN (0, 1)
)
SELECT session_id, q, CAST(min(correct) AS INTEGER) AS correct FROM usable
WHERE session_id IS NOT NULL AND q BETWEEN 1 AND 18
GROUP BY session_id, q HAVING min(correct) = max(correct)
