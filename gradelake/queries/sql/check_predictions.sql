-- Which silver batches were scored by a model that looks broken.
SELECT batch_id, count(*) AS row_count, count(*) - count(predicted_risk) AS missing_flags,
    count(*) FILTER (predicted_risk NOT IN (0, 1)) AS invalid_flags,
    count(*) FILTER (predicted_risk = 1) AS flagged, flagged / row_count AS flagged_rate,
    missing_flags + invalid_flags = 0 AND 100 * flagged > row_count AND 5 * flagged < 3 * row_count
        AS passed
FROM silver_scores
GROUP BY batch_id
