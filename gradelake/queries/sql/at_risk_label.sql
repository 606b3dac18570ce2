-- Each record's label beside the two scores that decide it.
SELECT record_id, math_score, reading_score,
    coalesce(math_score < 50 OR reading_score < 50, false)::INTEGER AS is_at_risk
FROM exam_results
