-- The education report as a separate reader gets it before, during and after a load.
WITH old AS (
    SELECT parental_education, math_score::HUGEINT + reading_score + writing_score AS points
    FROM fact_scores JOIN dim_demographics USING (demographic_id)
), staged AS (
    SELECT parental_education,
        TRY_CAST(trunc(math_score) + trunc(reading_score) + trunc(writing_score) AS HUGEINT) AS points,
        (gender IS NULL OR race_ethnicity IS NULL OR parental_education IS NULL
         OR lunch_type IS NULL OR test_preparation_course IS NULL
         OR length(trim(gender, ' ')) > 50 OR length(trim(race_ethnicity, ' ')) > 50
         OR length(trim(parental_education, ' ')) > 100 OR length(trim(lunch_type, ' ')) > 50
         OR length(trim(test_preparation_course, ' ')) > 50
         OR greatest(math_score, reading_score, writing_score, 0) >= 2147483648
         OR least(math_score, reading_score, writing_score, 0) <= -2147483649) AS unloadable
    FROM staging_scores
), seen AS (
    SELECT 'before' AS moment, * FROM old
    UNION ALL SELECT 'during', * FROM old
    UNION ALL SELECT 'after', * FROM old WHERE EXISTS (FROM staged WHERE unloadable)
    UNION ALL SELECT 'after', parental_education, points FROM staged
    WHERE NOT EXISTS (FROM staged WHERE unloadable)
)
SELECT moment, lower(trim(parental_education, ' ')) AS parental_education,
    count(*) AS total_students,
    ((200 * abs(sum(points)) + 3 * count(points)) // nullif(6 * count(points), 0))
        * sign(sum(points)) / 100 AS average_overall_score
FROM seen
GROUP BY 1, 2
