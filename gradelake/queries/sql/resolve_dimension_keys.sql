-- The staged rows that have a member in both dimensions, with ids in place of their texts.
WITH demographics AS (
    SELECT [lower(trim(x, ' ')) FOR x IN [gender, race_ethnicity, parental_education]] AS d,
        min(demographic_id) AS demographic_id
    FROM dim_demographics GROUP BY 1
), interventions AS (
    SELECT [lower(trim(x, ' ')) FOR x IN [lunch_type, test_preparation_course]] AS i,
        min(intervention_id) AS intervention_id
    FROM dim_interventions GROUP BY 1
)
SELECT demographic_id, intervention_id, math_score, reading_score, writing_score, predicted_risk
FROM staging_scores
JOIN demographics
    ON d = [lower(trim(x, ' ')) FOR x IN [gender, race_ethnicity, parental_education]]
JOIN interventions ON i = [lower(trim(x, ' ')) FOR x IN [lunch_type, test_preparation_course]]
