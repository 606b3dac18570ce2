-- Each model's held-out metrics beside those it achieved on later batches.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(metadata_json) AND regexp_matches(metadata_json, '^\s*\{')
        THEN metadata_json END AS document
    FROM model_files
), live AS (
    SELECT model_id, count(*) AS n, count(*) FILTER (predicted_risk = 1) AS flagged,
        count(*) FILTER (math_score < 50 OR reading_score < 50) AS at_risk,
        count(*) FILTER (predicted_risk = 1 AND (math_score < 50 OR reading_score < 50)) AS caught
    FROM silver_scores JOIN deliveries USING (batch_id)
    WHERE predicted_risk IN (0, 1) GROUP BY model_id
)
SELECT model_id, (document ->> 'training_rows')::BIGINT AS training_rows,
    (document ->> 'test_rows')::BIGINT AS test_rows,
    (document ->> '$.metrics.roc_auc')::DOUBLE AS recorded_auc,
    (document ->> '$.metrics.at_risk_precision')::DOUBLE AS recorded_precision,
    (document ->> '$.metrics.at_risk_recall')::DOUBLE AS recorded_recall,
    coalesce(n, 0) AS live_rows, caught / greatest(flagged, 1) AS live_precision,
    caught / greatest(at_risk, 1) AS live_recall
FROM documents LEFT JOIN live USING (model_id)
