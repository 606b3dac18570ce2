-- Tell resends from corrections by comparing each file with the last of the same name.
WITH files AS (
    SELECT *, lag(batch_id) OVER w AS previous_batch_id, lag(header_line) OVER w AS previous_header
    FROM deliveries WHERE header_line IS NOT NULL
    WINDOW w AS (PARTITION BY source_file ORDER BY received_at, batch_id)
), newer AS (
    SELECT batch_id, line_text, count(*) AS n FROM bronze_lines GROUP BY ALL
), older AS (
    SELECT files.batch_id, line_text, n FROM files JOIN newer ON newer.batch_id = previous_batch_id
), texts AS (
    SELECT batch_id, coalesce(newer.n, 0) AS a, coalesce(older.n, 0) AS b
    FROM newer FULL JOIN older USING (batch_id, line_text)
)
SELECT batch_id, source_file, previous_batch_id,
    coalesce(sum(least(a, b)), 0)::BIGINT AS lines_kept,
    sum(greatest(a - b, 0))::BIGINT AS lines_added,
    sum(greatest(b - a, 0))::BIGINT AS lines_removed,
    coalesce(header_line = previous_header, false) AND lines_added + lines_removed = 0 AS is_resend
FROM files LEFT JOIN texts USING (batch_id)
GROUP BY batch_id, source_file, previous_batch_id, header_line, previous_header
