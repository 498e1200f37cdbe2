-- Each model's threshold with the highest pooled macro F1, lowest on ties.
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
grid AS (
    SELECT m.model, CAST(k.range AS INTEGER) AS k FROM (SELECT DISTINCT model FROM cells) m, range(40, 81) k
    WHERE k.range <= CASE WHEN m.model = 'boosted' THEN 80 ELSE 79 END
),
conf AS (
    SELECT g.model, g.k,
           count(*) FILTER (WHERE c.pu > g.k * 100 AND c.correct = 1) AS tp,
           count(*) FILTER (WHERE c.pu > g.k * 100 AND c.correct = 0) AS fp,
           count(*) FILTER (WHERE c.pu <= g.k * 100 AND c.correct = 1) AS fn,
           count(*) FILTER (WHERE c.pu <= g.k * 100 AND c.correct = 0) AS tn
    FROM grid g JOIN cells c USING (model) GROUP BY g.model, g.k
),
curve AS (
    SELECT model, k, k / 100.0 AS threshold,
           (coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) + coalesce(2.0 * tn / nullif(2 * tn + fp + fn, 0), 0)) / 2 AS macro_f1
    FROM conf
),
best AS (
    SELECT model, k, threshold, macro_f1 FROM (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY macro_f1 DESC, k ASC) AS r FROM curve) WHERE r = 1
)
SELECT model, threshold, macro_f1 FROM best
