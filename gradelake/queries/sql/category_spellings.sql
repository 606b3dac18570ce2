-- The history's category values, each with the spellings under which it occurs.
WITH raw AS (
    SELECT column_name, category_value AS spelling, count(*) AS n
    FROM exam_results UNPIVOT INCLUDE NULLS (category_value FOR column_name IN (
        gender, race_ethnicity, parental_education, lunch_type, test_preparation_course))
    WHERE category_value IS NOT NULL GROUP BY ALL
)
SELECT column_name, lower(trim(spelling, ' ')) AS category_value, sum(n)::BIGINT AS row_count,
    count(*) AS spellings, first(spelling ORDER BY n DESC, spelling) AS top_spelling,
    (sum(n) - max(n))::BIGINT AS other_spelling_rows
FROM raw
GROUP BY 1, 2
