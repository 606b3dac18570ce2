-- Silver values that do not fit the warehouse's text lengths, integers or UUID batch id.
WITH misfits AS (
    SELECT batch_id AS batch,
        NOT regexp_full_match(batch_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') AS batch_id,
        length(trim(COLUMNS('gender|race_ethnicity|lunch_type|test_preparation_course'), ' ')) > 50,
        length(trim(parental_education, ' ')) > 100 AS parental_education,
        trunc(COLUMNS('(math|reading|writing)_score')) NOT BETWEEN -2147483648 AND 2147483647
    FROM silver_scores
)
SELECT batch AS batch_id, column_name, count(*) FILTER (misfit) AS violations,
    violations = 0 AS passed
FROM misfits UNPIVOT INCLUDE NULLS (misfit FOR column_name IN (COLUMNS(* EXCLUDE (batch))))
GROUP BY batch, column_name
