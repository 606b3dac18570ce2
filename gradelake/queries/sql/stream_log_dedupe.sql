-- Raise one support alert per day, student and scores from the repeating log; all alerts.
SELECT DISTINCT log_date::DATE AS log_day, student_id, math_score, reading_score
FROM at_risk_log
WHERE log_date IS NOT NULL AND student_id IS NOT NULL
