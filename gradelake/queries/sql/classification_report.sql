-- Precision, recall, F1 and support per class, with their averages and the accuracy.
WITH judged AS (
    SELECT coalesce(math_score < 50 OR reading_score < 50, false)::INTEGER AS actual, predicted_risk
    FROM silver_scores WHERE predicted_risk IN (0, 1)
), counts AS (
    SELECT class_name, (SELECT count(*) FROM judged WHERE actual = flag) AS n,
        (SELECT count(*) FROM judged WHERE predicted_risk = flag) AS predicted,
        (SELECT count(*) FROM judged WHERE actual = flag AND predicted_risk = flag) AS hits
    FROM (VALUES ('Not at risk', 0), ('At risk', 1)) t(class_name, flag)
), classes AS (
    SELECT *, hits / greatest(predicted, 1) AS p, hits / greatest(n, 1) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f, n / greatest(sum(n) OVER (), 1) AS w
    FROM counts
)
SELECT class_name, p AS precision, r AS recall, f AS f1, n AS support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, sum(hits) / greatest(sum(n), 1), sum(n)::BIGINT
FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(p * w), sum(r * w), sum(f * w), sum(n)::BIGINT FROM classes
