-- Keep the education report up to date while facts arrive; its final state.
WITH facts AS (
    SELECT *, math_score::HUGEINT + reading_score + writing_score AS points
    FROM fact_scores JOIN dim_demographics USING (demographic_id)
)
SELECT lower(trim(parental_education, ' ')) AS parental_education, count(*) AS total_students,
    ((200 * abs(sum(points)) + 3 * count(points)) // nullif(6 * count(points), 0))
        * sign(sum(points)) / 100 AS average_overall_score,
    count(*) FILTER (predicted_risk = 1) AS predicted_at_risk
FROM facts
GROUP BY 1
