-- All weightings that reach the top blended macro F1.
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
aligned AS (
    SELECT session_id, q,
           max(prob) FILTER (WHERE model = 'boosted') AS boosted,
           max(prob) FILTER (WHERE model = 'svm') AS svm,
           max(prob) FILTER (WHERE model = 'neural') AS neural
    FROM scores GROUP BY session_id, q
),
cellsx AS (
    SELECT a.session_id, a.q, a.boosted, a.svm, a.neural, CAST(c.correct AS INTEGER) AS correct
    FROM aligned a JOIN clean c USING (session_id, q)
    WHERE a.boosted IS NOT NULL AND a.svm IS NOT NULL AND a.neural IS NOT NULL
),
w AS (
    SELECT CAST(a.range * 5 AS BIGINT) AS wb, CAST(b.range AS BIGINT) AS ws
    FROM range(0, 20) a, range(0, 100) b WHERE a.range * 5 + b.range < 100
),
u AS (
    SELECT CAST(round(boosted * 10000) AS BIGINT) AS ub, CAST(round(svm * 10000) AS BIGINT) AS us,
           CAST(round(neural * 10000) AS BIGINT) AS un, correct FROM cellsx
),
bl AS (SELECT w.wb, w.ws, u.correct, w.wb * u.ub + w.ws * u.us + (100 - w.wb - w.ws) * u.un AS u6 FROM w, u),
conf AS (
    SELECT bl.wb, bl.ws, k.range AS k,
           count(*) FILTER (WHERE u6 > k.range * 10000 AND correct = 1) AS tp,
           count(*) FILTER (WHERE u6 > k.range * 10000 AND correct = 0) AS fp,
           count(*) FILTER (WHERE u6 <= k.range * 10000 AND correct = 1) AS fn,
           count(*) FILTER (WHERE u6 <= k.range * 10000 AND correct = 0) AS tn
    FROM bl, range(40, 81) k GROUP BY bl.wb, bl.ws, k.range
),
curve AS (
    SELECT wb, ws, k,
           (coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) + coalesce(2.0 * tn / nullif(2 * tn + fp + fn, 0), 0)) / 2 AS f1
    FROM conf
),
results AS (
    SELECT wb / 100.0 AS w_boosted, ws / 100.0 AS w_svm, (100 - wb - ws) / 100.0 AS w_neural, k / 100.0 AS threshold, f1
    FROM (SELECT *, row_number() OVER (PARTITION BY wb, ws ORDER BY f1 DESC, k ASC) AS r FROM curve) WHERE r = 1
)
SELECT * FROM results WHERE f1 = (SELECT max(f1) FROM results)
