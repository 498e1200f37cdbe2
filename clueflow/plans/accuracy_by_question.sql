-- Accuracy per model and question at prob > 0.5, plus each model's unweighted mean over questions.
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
scores AS (
    SELECT DISTINCT model, session_id, q, fold, prob FROM model_scores WHERE prob IS NOT NULL AND NOT isnan(prob)
),
cells AS (
    SELECT s.model, s.session_id, s.q, s.fold, s.prob, CAST(c.correct AS INTEGER) AS correct,
           CAST(round(s.prob * 10000) AS BIGINT) AS pu
    FROM scores s JOIN clean c USING (session_id, q)
),
per_q AS (
    SELECT model, q, count(*) AS rows,
           avg(CASE WHEN CAST(pu > 5000 AS INTEGER) = correct THEN 1.0 ELSE 0.0 END) AS accuracy
    FROM cells GROUP BY model, q
)
SELECT model, q, rows, accuracy FROM per_q
UNION ALL
SELECT model, NULL, CAST(sum(rows) AS BIGINT), avg(accuracy) FROM per_q GROUP BY model
