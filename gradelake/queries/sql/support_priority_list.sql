-- The ten at-risk students with the weakest scores in each demographic.
WITH weak AS (
    SELECT *, least(math_score, reading_score) AS weakest_score FROM fact_scores
    WHERE demographic_id IS NOT NULL AND (math_score < 50 OR reading_score < 50)
)
SELECT demographic_id,
    row_number() OVER (PARTITION BY demographic_id ORDER BY weakest_score, student_id)::INTEGER
        AS priority,
    student_id, weakest_score, predicted_risk,
    count(*) OVER (PARTITION BY demographic_id) AS group_at_risk
FROM weak
QUALIFY priority <= 10
