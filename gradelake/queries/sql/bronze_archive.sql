-- Archive every waiting file, twice to show that nothing repeats, and read the lines back.
WITH lines AS (
    SELECT batch_id, 1 AS line_number, header_line AS line_text FROM deliveries
    UNION ALL
    SELECT batch_id, 1 + row_number() OVER (PARTITION BY batch_id ORDER BY line_id), line_text
    FROM bronze_lines
)
SELECT batch_id, line_number, received_at::DATE AS dt,
    strftime(received_at, '%Y-%m-%d') || '_' || batch_id[1:8] || '_' || source_file AS archive_name,
    line_text
FROM deliveries JOIN lines USING (batch_id)
WHERE header_line IS NOT NULL
