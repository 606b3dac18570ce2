-- The class balance per batch, and how counting writing scores would change it.
WITH labelled AS (
    SELECT *, coalesce(math_score < 50 OR reading_score < 50, false) AS failing FROM exam_results
)
SELECT batch_id, count(*) FILTER (failing) AS at_risk, count(*) - at_risk AS not_at_risk,
    at_risk / count(*) AS at_risk_rate,
    count(*) FILTER (NOT failing AND writing_score < 50) AS writing_only,
    (at_risk + writing_only) / count(*) AS rate_with_writing
FROM labelled
GROUP BY batch_id
