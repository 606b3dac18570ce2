-- Which log entries still agree with the facts, whose ids change with every reload.
SELECT log_id, l.student_id,
    CASE WHEN l.student_id IS NULL THEN 'no_id'
        WHEN f.student_id IS NULL THEN 'missing'
        WHEN l.math_score IS NOT DISTINCT FROM f.math_score
            AND l.reading_score IS NOT DISTINCT FROM f.reading_score THEN 'same'
        ELSE 'changed' END AS status,
    f.batch_id AS current_batch_id,
    CASE WHEN f.student_id IS NOT NULL
        THEN coalesce(f.math_score < 50 OR f.reading_score < 50, false) END AS at_risk_now
FROM at_risk_log l LEFT JOIN fact_scores f ON l.student_id = f.student_id
