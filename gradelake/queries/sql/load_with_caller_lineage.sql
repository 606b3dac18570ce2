-- Load the staged batch under an id that is no UUID, then under one; gold after each attempt.
WITH attempts AS (
    SELECT 1 AS attempt, 'resit-02' AS given_id, 'bad_batch_id' AS outcome
    UNION ALL
    SELECT 2, '5d0c7a1e-93b4-4f62-8a17-c2e6b940d358', if(count(*) = 0, 'loaded', 'unloadable')
    FROM staging_scores
    WHERE gender IS NULL OR race_ethnicity IS NULL OR parental_education IS NULL
        OR lunch_type IS NULL OR test_preparation_course IS NULL
        OR length(trim(gender, ' ')) > 50 OR length(trim(race_ethnicity, ' ')) > 50
        OR length(trim(parental_education, ' ')) > 100 OR length(trim(lunch_type, ' ')) > 50
        OR length(trim(test_preparation_course, ' ')) > 50
        OR greatest(math_score, reading_score, writing_score, 0) >= 2147483648
        OR least(math_score, reading_score, writing_score, 0) <= -2147483649
), facts AS (
    SELECT attempt, predicted_risk, math_score::BIGINT AS math_score,
        batch_id = given_id AND source_file = 'test.csv' AND model_version = 'test-version'
            AS stamped
    FROM attempts, fact_scores WHERE outcome != 'loaded'
    UNION ALL
    SELECT attempt, predicted_risk, TRY_CAST(trunc(math_score) AS BIGINT), true
    FROM attempts, staging_scores WHERE outcome = 'loaded'
), new_demographics AS (
    SELECT lower(trim(COLUMNS('gender|ethnicity|education'), ' ')) FROM staging_scores
    EXCEPT SELECT lower(trim(COLUMNS('gender|ethnicity|education'), ' ')) FROM dim_demographics
), new_interventions AS (
    SELECT lower(trim(COLUMNS('lunch|course'), ' ')) FROM staging_scores
    EXCEPT SELECT lower(trim(COLUMNS('lunch|course'), ' ')) FROM dim_interventions
)
SELECT attempt, outcome,
    (SELECT count(*) FROM dim_demographics)
        + if(outcome = 'loaded', (SELECT count(*) FROM new_demographics), 0)
        AS demographic_members,
    (SELECT count(*) FROM dim_interventions)
        + if(outcome = 'loaded', (SELECT count(*) FROM new_interventions), 0)
        AS intervention_members,
    count(facts.attempt) AS fact_rows, count(*) FILTER (stamped) AS stamped_facts,
    count(*) FILTER (predicted_risk = 1) AS flagged_facts,
    coalesce(sum(math_score), 0)::BIGINT AS math_total
FROM attempts LEFT JOIN facts USING (attempt)
GROUP BY attempt, outcome
