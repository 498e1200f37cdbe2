-- Pooled macro F1 of each model at prob > 0.5.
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
conf AS (
    SELECT model, count(*) AS rows,
           count(*) FILTER (WHERE pu > 5000 AND correct = 1) AS tp, count(*) FILTER (WHERE pu > 5000 AND correct = 0) AS fp,
           count(*) FILTER (WHERE pu <= 5000 AND correct = 1) AS fn, count(*) FILTER (WHERE pu <= 5000 AND correct = 0) AS tn
    FROM cells GROUP BY model
)
SELECT model, 0.5 AS threshold, rows,
       (coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) + coalesce(2.0 * tn / nullif(2 * tn + fp + fn, 0), 0)) / 2 AS macro_f1
FROM conf
