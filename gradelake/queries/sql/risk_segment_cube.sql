-- Students, risk and mean score for every combination of category filters.
WITH facts AS (
    SELECT f.*, math_score < 50 OR reading_score < 50 AS failing,
        lower(trim(COLUMNS('gender|race_ethnicity|parental_education|lunch_type|_course'), ' '))
    FROM fact_scores f
    JOIN dim_demographics USING (demographic_id)
    JOIN dim_interventions USING (intervention_id)
)
SELECT coalesce(f.gender, 'ALL') AS gender, coalesce(f.race_ethnicity, 'ALL') AS race_ethnicity,
    coalesce(f.parental_education, 'ALL') AS parental_education,
    coalesce(f.lunch_type, 'ALL') AS lunch_type,
    coalesce(f.test_preparation_course, 'ALL') AS test_preparation_course,
    count(*) AS students, count(*) FILTER (failing) AS at_risk,
    count(*) FILTER (predicted_risk = 1) AS predicted_at_risk,
    count(*) FILTER (failing AND predicted_risk = 0) AS missed,
    avg(math_score::HUGEINT + reading_score + writing_score) / 3 AS mean_overall
FROM facts f
GROUP BY CUBE (
    f.gender, f.race_ethnicity, f.parental_education, f.lunch_type, f.test_preparation_course)
HAVING count(*) > 0
