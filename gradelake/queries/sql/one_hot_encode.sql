-- The indicator that each staged category sets, among those learned from the history.
WITH learned AS (
    SELECT DISTINCT unnest([1, 2, 3, 4, 5]) AS place,
        unnest([gender, race_ethnicity, parental_education, lunch_type, test_preparation_course])
            AS text
    FROM exam_results
), slots AS (
    SELECT *, (row_number() OVER (ORDER BY place, text NULLS LAST) - 1)::INTEGER AS slot
    FROM learned
)
SELECT gender, race_ethnicity, parental_education, lunch_type, test_preparation_course,
    (SELECT slot FROM slots WHERE place = 1 AND text IS NOT DISTINCT FROM gender)
        AS gender_slot,
    (SELECT slot FROM slots WHERE place = 2 AND text IS NOT DISTINCT FROM race_ethnicity)
        AS race_ethnicity_slot,
    (SELECT slot FROM slots WHERE place = 3 AND text IS NOT DISTINCT FROM parental_education)
        AS parental_education_slot,
    (SELECT slot FROM slots WHERE place = 4 AND text IS NOT DISTINCT FROM lunch_type)
        AS lunch_type_slot,
    (SELECT slot FROM slots WHERE place = 5 AND text IS NOT DISTINCT FROM test_preparation_course)
        AS test_preparation_course_slot,
    (SELECT count(*) FROM slots)::INTEGER AS width
FROM staging_scores
