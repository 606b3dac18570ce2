-- How many records of the history are at risk, and how many are not.
SELECT count(*) FILTER (math_score < 50 OR reading_score < 50) AS at_risk,
    count(*) - at_risk AS not_at_risk, at_risk / nullif(count(*), 0) AS at_risk_rate
FROM exam_results
