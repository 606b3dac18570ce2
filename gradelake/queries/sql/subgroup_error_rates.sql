-- Whether some groups of students are missed or wrongly flagged more than others.
WITH judged AS (
    SELECT *, coalesce(math_score < 50 OR reading_score < 50, false) AS failing
    FROM silver_scores WHERE predicted_risk IN (0, 1)
)
SELECT column_name, lower(trim(category_value, ' ')) AS category_value, count(*) AS row_count,
    count(*) FILTER (failing) AS at_risk, avg(predicted_risk) AS flagged_rate,
    avg(1 - predicted_risk) FILTER (failing) AS miss_rate,
    avg(predicted_risk) FILTER (NOT failing) AS false_alarm_rate,
    miss_rate / nullif((SELECT avg(1 - predicted_risk) FROM judged WHERE failing), 0) AS miss_ratio
FROM judged UNPIVOT (category_value FOR column_name IN (
    gender, race_ethnicity, parental_education, lunch_type, test_preparation_course))
GROUP BY 1, 2
