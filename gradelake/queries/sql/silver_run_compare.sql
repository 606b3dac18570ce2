-- Each kept silver run beside the previous run of the same source file.
WITH runs AS (
    SELECT batch_id, source_file, received_at, count(*) AS row_count,
        100 * count(*) FILTER (predicted_risk = 1) / count(*) AS predicted_percent,
        100 * count(*) FILTER (math_score < 50 OR reading_score < 50) / count(*) AS at_risk_percent
    FROM silver_scores JOIN deliveries USING (batch_id) GROUP BY ALL
)
SELECT *, lag(batch_id) OVER w AS previous_batch_id, lag(row_count) OVER w AS previous_row_count,
    lag(predicted_percent) OVER w AS previous_predicted_percent,
    lag(at_risk_percent) OVER w AS previous_at_risk_percent
FROM runs
WINDOW w AS (PARTITION BY source_file ORDER BY received_at, batch_id)
