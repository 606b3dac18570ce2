-- Exactly how well the stored probabilities rank at-risk students, per run and overall.
WITH scoped AS (
    SELECT unnest(['batch', 'all']) AS scope, unnest([batch_id, '']) AS batch_id, model_score,
        coalesce(math_score < 50 OR reading_score < 50, false) AS at_risk
    FROM silver_scores
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY scope, batch_id ORDER BY model_score)
        + (count(*) OVER (PARTITION BY scope, batch_id, model_score) - 1) / 2 AS midrank
    FROM scoped WHERE model_score IS NOT NULL
)
SELECT scope, batch_id, count(*) FILTER (at_risk) AS positives,
    count(*) FILTER (NOT at_risk) AS negatives,
    (sum(midrank) FILTER (at_risk) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
FROM (SELECT scope, batch_id FROM scoped UNION SELECT 'all', '')
LEFT JOIN ranked USING (scope, batch_id)
GROUP BY scope, batch_id
