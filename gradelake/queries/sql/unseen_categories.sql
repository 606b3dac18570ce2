-- Staged values that the history never showed, which a model silently ignores.
WITH staged AS (
    SELECT column_name, category_value, count(*) AS row_count
    FROM staging_scores UNPIVOT INCLUDE NULLS (category_value FOR column_name IN (
        gender, race_ethnicity, parental_education, lunch_type, test_preparation_course))
    WHERE category_value IS NOT NULL GROUP BY ALL
), known AS (
    SELECT DISTINCT column_name, category_value
    FROM exam_results UNPIVOT INCLUDE NULLS (category_value FOR column_name IN (
        gender, race_ethnicity, parental_education, lunch_type, test_preparation_course))
)
SELECT *, row_count / (SELECT count(*) FROM staging_scores) AS row_share,
    EXISTS (FROM known k WHERE k.column_name = s.column_name
        AND lower(trim(k.category_value, ' ')) = lower(trim(s.category_value, ' ')))
        AS known_when_folded
FROM staged s ANTI JOIN known USING (column_name, category_value)
