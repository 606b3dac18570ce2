-- Append the silver batches that the facts lack, twice; the final facts summed up per batch.
WITH refused AS (
    SELECT batch_id FROM silver_scores
    WHERE (gender IS NULL OR race_ethnicity IS NULL OR parental_education IS NULL
         OR lunch_type IS NULL OR test_preparation_course IS NULL
         OR length(trim(gender, ' ')) > 50 OR length(trim(race_ethnicity, ' ')) > 50
         OR length(trim(parental_education, ' ')) > 100 OR length(trim(lunch_type, ' ')) > 50
         OR length(trim(test_preparation_course, ' ')) > 50
         OR greatest(math_score, reading_score, writing_score, 0) >= 2147483648
         OR least(math_score, reading_score, writing_score, 0) <= -2147483649)
        OR NOT regexp_full_match(batch_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
), facts AS (
    SELECT batch_id, false AS added, math_score, reading_score FROM fact_scores
    UNION ALL
    SELECT batch_id, true, TRY_CAST(trunc(math_score) AS INTEGER),
        TRY_CAST(trunc(reading_score) AS INTEGER)
    FROM silver_scores
    WHERE batch_id NOT IN (SELECT batch_id FROM fact_scores) AND batch_id NOT IN (FROM refused)
)
SELECT batch_id, added, count(*) AS fact_rows,
    count(*) FILTER (math_score < 50 OR reading_score < 50) AS at_risk_facts,
    sum(math_score)::BIGINT AS math_total
FROM facts
GROUP BY ALL
