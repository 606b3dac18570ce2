-- Missing values in the history per batch and column, and those that would break a load.
WITH nulls AS (
    SELECT batch_id, math_score + reading_score + writing_score IS NOT NULL AS kept,
        COLUMNS(* EXCLUDE (record_id, batch_id, taken_at)) IS NULL
    FROM exam_results
)
SELECT batch_id, column_name, count(*) FILTER (missing) AS null_rows,
    count(*) FILTER (missing AND kept) AS violations, violations = 0 AS passed
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (batch_id, kept)) INTO NAME column_name VALUE missing)
GROUP BY batch_id, column_name
