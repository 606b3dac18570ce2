-- The model's input: categories, label, and a weight that balances the classes.
WITH labelled AS (
    SELECT record_id, gender, race_ethnicity, parental_education, lunch_type,
        test_preparation_course,
        coalesce(math_score < 50 OR reading_score < 50, false)::INTEGER AS is_at_risk
    FROM exam_results
)
SELECT *, count(*) OVER (PARTITION BY is_at_risk) AS class_rows,
    count(*) OVER () / (count(DISTINCT is_at_risk) OVER () * class_rows) AS weight
FROM labelled
