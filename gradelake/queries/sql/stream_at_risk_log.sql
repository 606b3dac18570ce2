-- Log at-risk students as their facts arrive; the whole log.
SELECT student_id, load_date AS log_date, batch_id, math_score, reading_score,
    'Math/Reading Support Required' AS intervention_needed
FROM fact_scores
WHERE math_score < 50 OR reading_score < 50
