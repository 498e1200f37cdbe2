-- The three models' probabilities and the answer, for cells all three scored.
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
)
SELECT * FROM cellsx
