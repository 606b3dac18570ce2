-- The dashboard's measures of scores and risk, overall and per value of each category.
WITH facts AS (
    SELECT f.*, 'ALL' AS overall, coalesce(math_score < 50 OR reading_score < 50, false) AS failing,
        lower(trim(COLUMNS('gender|race_ethnicity|parental_education|lunch_type|_course'), ' '))
    FROM fact_scores f
    LEFT JOIN dim_demographics USING (demographic_id)
    LEFT JOIN dim_interventions USING (intervention_id)
)
SELECT breakdown, coalesce(shown, 'UNKNOWN') AS segment, count(*) AS students,
    avg(math_score) AS math_mean, avg(reading_score) AS reading_mean,
    avg(writing_score) AS writing_mean,
    avg(math_score::HUGEINT + reading_score + writing_score) / 3 AS mean_overall,
    count(*) FILTER (failing) AS at_risk, at_risk / students AS at_risk_rate,
    count(*) FILTER (predicted_risk = 1) AS predicted_at_risk,
    predicted_at_risk / students AS predicted_rate,
    count(*) FILTER (failing AND predicted_risk = 1) / nullif(at_risk, 0) AS caught_rate,
    max(load_date) AS last_loaded
FROM facts UNPIVOT INCLUDE NULLS (shown FOR breakdown IN (
    overall, gender, race_ethnicity, parental_education, lunch_type, test_preparation_course))
GROUP BY 1, 2
