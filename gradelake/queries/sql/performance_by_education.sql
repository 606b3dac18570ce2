-- Students and mean overall score per level of parental education, through the named view.
WITH facts AS (
    SELECT *, math_score::HUGEINT + reading_score + writing_score AS points
    FROM fact_scores JOIN dim_demographics USING (demographic_id)
)
SELECT lower(trim(parental_education, ' ')) AS parental_education, count(*) AS total_students,
    ((200 * abs(sum(points)) + 3 * count(points)) // nullif(6 * count(points), 0))
        * sign(sum(points)) / 100 AS average_overall_score
FROM facts
GROUP BY 1
