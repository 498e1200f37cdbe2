-- The boosted model's probabilities on the labelled-session x question grid, 0 where unscored.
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
    SELECT session_id, q FROM usable
    WHERE session_id IS NOT NULL AND q BETWEEN 1 AND 18
    GROUP BY session_id, q HAVING min(correct) = max(correct)
),
scores AS (
    SELECT DISTINCT session_id, q, prob FROM model_scores
    WHERE model = 'boosted' AND prob IS NOT NULL AND NOT isnan(prob)
)
SELECT s.session_id, CAST(q.range AS INTEGER) AS q, coalesce(scores.prob, 0) AS prob
FROM (SELECT DISTINCT session_id FROM clean) s CROSS JOIN range(1, 19) q
LEFT JOIN scores ON scores.session_id = s.session_id AND scores.q = q.range
