-- Store the cleaned history by date and batch, rewrite the last run, and sum up each run.
WITH records AS (
    SELECT *, math_score + reading_score + writing_score IS NOT NULL AS kept FROM exam_results
)
SELECT batch_id, received_at::DATE AS dt, count(*) AS rows_ingested,
    count(*) FILTER (NOT kept) AS rows_dropped, count(*) FILTER (kept) AS silver_rows,
    avg(math_score) FILTER (kept) AS math_mean, avg(reading_score) FILTER (kept) AS reading_mean,
    avg(writing_score) FILTER (kept) AS writing_mean
FROM records JOIN deliveries USING (batch_id)
GROUP BY ALL
