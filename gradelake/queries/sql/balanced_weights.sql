-- The weight of each class, learned from the training split alone.
WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (math_score < 50 OR reading_score < 50) AS at_risk,
        (n + 4) // 5 AS held_out,
        (2 * held_out * at_risk + n) // nullif(2 * n, 0) AS held_out_at_risk
    FROM exam_results
), classes AS (
    SELECT unnest([0, 1]) AS is_at_risk,
        unnest([n - at_risk - held_out + held_out_at_risk, at_risk - held_out_at_risk]) AS class_rows
    FROM sizes
)
SELECT *, sum(class_rows) OVER () / (count(*) OVER () * class_rows) AS weight
FROM classes WHERE class_rows > 0
