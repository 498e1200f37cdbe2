-- Per model, question and class: precision, recall, F1, support at prob >= best threshold.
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
),
qc AS (
    SELECT c.model, c.q,
           CAST(count(*) FILTER (WHERE c.pu >= b.k * 100 AND c.correct = 1) AS DOUBLE) AS tp,
           CAST(count(*) FILTER (WHERE c.pu >= b.k * 100 AND c.correct = 0) AS DOUBLE) AS fp,
           CAST(count(*) FILTER (WHERE c.pu < b.k * 100 AND c.correct = 1) AS DOUBLE) AS fn,
           CAST(count(*) FILTER (WHERE c.pu < b.k * 100 AND c.correct = 0) AS DOUBLE) AS tn
    FROM cells c JOIN best b USING (model) GROUP BY c.model, c.q
),
z AS (
    SELECT *, CASE WHEN (tp + fn > 0 AND tp + fp = 0) AND NOT (tn + fp > 0 AND tn + fn = 0) THEN 1.0 ELSE 0.0 END AS z FROM qc
),
pr AS (
    SELECT model, q, tp, fp, fn, tn, z,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE z END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE z END AS r1,
           CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE z END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE z END AS r0
    FROM z
),
f AS (
    SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE z END AS f1,
              CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE z END AS f0,
              tp + fn AS s1, tn + fp AS s0, tp + fn + tn + fp AS t
    FROM pr
)
SELECT model, q, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model, q, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT model, q, 'accuracy', NULL, NULL, (tp + tn) / t, CAST(t AS BIGINT) FROM f
UNION ALL SELECT model, q, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(t AS BIGINT) FROM f
UNION ALL SELECT model, q, 'weighted avg', (p0 * s0 + p1 * s1) / t, (r0 * s0 + r1 * s1) / t, (f0 * s0 + f1 * s1) / t, CAST(t AS BIGINT) FROM f
