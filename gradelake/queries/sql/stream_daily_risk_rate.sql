-- Track the at-risk rate by exam day while results arrive out of order; its final state.
SELECT taken_at::DATE AS exam_day, count(*) AS students,
    count(*) FILTER (math_score < 50 OR reading_score < 50) AS at_risk,
    at_risk / students AS at_risk_rate
FROM exam_results
WHERE taken_at IS NOT NULL AND math_score + reading_score + writing_score IS NOT NULL
GROUP BY 1
