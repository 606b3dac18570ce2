-- Whether each batch of the history has all its scores, and all between 0 and 100.
SELECT batch_id, column_name, count(*) AS row_count, count(*) - count(score) AS null_rows,
    count(*) FILTER (score < 0) AS below_rows, count(*) FILTER (score > 100) AS above_rows,
    min(score) AS lowest, max(score) AS highest, null_rows + below_rows + above_rows = 0 AS passed
FROM exam_results
UNPIVOT INCLUDE NULLS (score FOR column_name IN (math_score, reading_score, writing_score))
GROUP BY batch_id, column_name
