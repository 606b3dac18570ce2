-- Store all scored runs by date and batch, and count the rows that each folder holds.
SELECT received_at::DATE AS dt, batch_id, count(*) AS silver_rows
FROM silver_scores LEFT JOIN deliveries USING (batch_id)
GROUP BY ALL
