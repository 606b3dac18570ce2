-- The facts' size, batches and ids before and after an attempt to load the staged batch.
WITH attempt AS (
    SELECT if(count(*) = 0, 'loaded', 'refused') AS outcome FROM staging_scores
    WHERE gender IS NULL OR race_ethnicity IS NULL OR parental_education IS NULL
        OR lunch_type IS NULL OR test_preparation_course IS NULL
        OR length(trim(gender, ' ')) > 50 OR length(trim(race_ethnicity, ' ')) > 50
        OR length(trim(parental_education, ' ')) > 100 OR length(trim(lunch_type, ' ')) > 50
        OR length(trim(test_preparation_course, ' ')) > 50
        OR greatest(math_score, reading_score, writing_score, 0) >= 2147483648
        OR least(math_score, reading_score, writing_score, 0) <= -2147483649
), old AS (
    SELECT count(*) AS fact_rows, count(DISTINCT batch_id) AS batches,
        min(student_id) AS first_id, max(student_id) AS last_id
    FROM fact_scores
), new AS (
    SELECT count(*), least(count(*), 1), min(1), nullif(count(*), 0) FROM staging_scores
)
SELECT 'before' AS moment, * FROM old, attempt
UNION ALL SELECT 'after', * FROM old, attempt WHERE outcome = 'refused'
UNION ALL SELECT 'after', * FROM new, attempt WHERE outcome = 'loaded'
