-- The number of students who need support, from one logged day to the next.
WITH days AS (
    SELECT log_date::DATE AS log_day, count(DISTINCT log_date) AS runs, count(*) AS entries,
        count(DISTINCT student_id) AS students,
        count(DISTINCT student_id) FILTER (math_score < 50) AS math_students,
        count(DISTINCT student_id) FILTER (reading_score < 50) AS reading_students
    FROM at_risk_log WHERE log_date IS NOT NULL GROUP BY 1
)
SELECT *, students - lag(students) OVER (ORDER BY log_day) AS students_change FROM days
