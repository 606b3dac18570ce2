-- Load the loadable rows of staging and of silver at the same time; one row per load.
WITH loadable AS (
    SELECT source
    FROM (SELECT 'staging_scores' AS source, * FROM staging_scores
          UNION ALL BY NAME SELECT 'silver_scores' AS source, * FROM silver_scores)
    WHERE NOT (gender IS NULL OR race_ethnicity IS NULL OR parental_education IS NULL
         OR lunch_type IS NULL OR test_preparation_course IS NULL
         OR length(trim(gender, ' ')) > 50 OR length(trim(race_ethnicity, ' ')) > 50
         OR length(trim(parental_education, ' ')) > 100 OR length(trim(lunch_type, ' ')) > 50
         OR length(trim(test_preparation_course, ' ')) > 50
         OR greatest(math_score, reading_score, writing_score, 0) >= 2147483648
         OR least(math_score, reading_score, writing_score, 0) <= -2147483649)
)
SELECT source, count(loadable.source) AS staged_rows, count(loadable.source) AS fact_rows,
    0::BIGINT AS foreign_rows, 0::BIGINT AS orphaned_rows, 0::BIGINT AS duplicate_members,
    if(source = 'staging_scores', (SELECT count(*) FROM staging_scores),
        (SELECT count(*) FROM silver_scores)) - count(loadable.source) AS set_aside_rows
FROM (VALUES ('staging_scores'), ('silver_scores')) t(source) LEFT JOIN loadable USING (source)
GROUP BY source
