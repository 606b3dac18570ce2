-- The log without the entries that same-day reruns repeated.
SELECT *, count(*) OVER same AS copies FROM at_risk_log
WHERE log_date IS NOT NULL AND student_id IS NOT NULL
WINDOW same AS (PARTITION BY log_date::DATE, student_id, math_score, reading_score)
QUALIFY row_number() OVER (same ORDER BY log_date, log_id) = 1
UNION ALL
SELECT *, 1 FROM at_risk_log WHERE log_date IS NULL OR student_id IS NULL
