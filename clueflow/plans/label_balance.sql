-- Sessions answering each question correctly and incorrectly (clean labels), 36 rows.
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
),
grid AS (SELECT CAST(q.range AS INTEGER) AS q, c.range AS correct FROM range(1, 19) q, range(2) c)
SELECT grid.q, CAST(grid.correct AS INTEGER) AS correct, count(clean.session_id) AS sessions
FROM grid LEFT JOIN clean ON clean.q = grid.q AND clean.correct = grid.correct
GROUP BY grid.q, grid.correct
