-- Watch arriving batches for dropped, unloadable and late rows; each batch's final status.
WITH records AS (
    SELECT batch_id, taken_at, math_score + reading_score + writing_score IS NULL AS dropped,
        (gender IS NULL OR race_ethnicity IS NULL OR parental_education IS NULL
         OR lunch_type IS NULL OR test_preparation_course IS NULL
         OR length(trim(gender, ' ')) > 50 OR length(trim(race_ethnicity, ' ')) > 50
         OR length(trim(parental_education, ' ')) > 100 OR length(trim(lunch_type, ' ')) > 50
         OR length(trim(test_preparation_course, ' ')) > 50
         OR greatest(math_score, reading_score, writing_score, 0) >= 2147483648
         OR least(math_score, reading_score, writing_score, 0) <= -2147483649) AS unloadable
    FROM exam_results
)
SELECT batch_id, count(received_at) > 0 AS registered, count(*) AS rows_ingested,
    count(*) FILTER (dropped) AS rows_dropped,
    count(*) FILTER (unloadable AND NOT dropped) AS unloadable_rows,
    count(*) FILTER (taken_at + INTERVAL 168 HOUR < received_at) AS late_rows,
    rows_ingested > rows_dropped AND unloadable_rows = 0 AS will_load
FROM records LEFT JOIN deliveries USING (batch_id)
GROUP BY batch_id
