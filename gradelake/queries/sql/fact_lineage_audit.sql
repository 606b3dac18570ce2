-- The loads, files and model versions behind the facts, and how many cannot be traced.
SELECT load_date, f.source_file, model_version, count(*) AS fact_rows,
    count(DISTINCT f.batch_id) AS batches, count(*) FILTER (predicted_risk = 1) AS flagged,
    count(*) FILTER (d.batch_id IS NULL) AS undelivered_rows,
    count(*) FILTER (d.source_file = f.source_file AND model_version <> 'unknown') AS traceable_rows
FROM fact_scores f LEFT JOIN deliveries d ON f.batch_id = d.batch_id
GROUP BY ALL
