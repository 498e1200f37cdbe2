-- Clean labels pivoted to one row per session, one column per question.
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
SELECT session_id,
       CAST(max(correct) FILTER (WHERE q = 1) AS INTEGER) AS q1, CAST(max(correct) FILTER (WHERE q = 2) AS INTEGER) AS q2,
       CAST(max(correct) FILTER (WHERE q = 3) AS INTEGER) AS q3, CAST(max(correct) FILTER (WHERE q = 4) AS INTEGER) AS q4,
       CAST(max(correct) FILTER (WHERE q = 5) AS INTEGER) AS q5, CAST(max(correct) FILTER (WHERE q = 6) AS INTEGER) AS q6,
       CAST(max(correct) FILTER (WHERE q = 7) AS INTEGER) AS q7, CAST(max(correct) FILTER (WHERE q = 8) AS INTEGER) AS q8,
       CAST(max(correct) FILTER (WHERE q = 9) AS INTEGER) AS q9, CAST(max(correct) FILTER (WHERE q = 10) AS INTEGER) AS q10,
       CAST(max(correct) FILTER (WHERE q = 11) AS INTEGER) AS q11, CAST(max(correct) FILTER (WHERE q = 12) AS INTEGER) AS q12,
       CAST(max(correct) FILTER (WHERE q = 13) AS INTEGER) AS q13, CAST(max(correct) FILTER (WHERE q = 14) AS INTEGER) AS q14,
       CAST(max(correct) FILTER (WHERE q = 15) AS INTEGER) AS q15, CAST(max(correct) FILTER (WHERE q = 16) AS INTEGER) AS q16,
       CAST(max(correct) FILTER (WHERE q = 17) AS INTEGER) AS q17, CAST(max(correct) FILTER (WHERE q = 18) AS INTEGER) AS q18
FROM clean GROUP BY session_id
