-- Replay all kept silver runs in order of arrival; what each load changed.
WITH staged AS (
    SELECT batch_id,
        [lower(trim(x, ' ')) FOR x IN [gender, race_ethnicity, parental_education]] AS demographic,
        [lower(trim(x, ' ')) FOR x IN [lunch_type, test_preparation_course]] AS intervention,
        (gender IS NULL OR race_ethnicity IS NULL OR parental_education IS NULL
         OR lunch_type IS NULL OR test_preparation_course IS NULL
         OR length(trim(gender, ' ')) > 50 OR length(trim(race_ethnicity, ' ')) > 50
         OR length(trim(parental_education, ' ')) > 100 OR length(trim(lunch_type, ' ')) > 50
         OR length(trim(test_preparation_course, ' ')) > 50
         OR greatest(math_score, reading_score, writing_score, 0) >= 2147483648
         OR least(math_score, reading_score, writing_score, 0) <= -2147483649) AS unloadable
    FROM silver_scores
), runs AS (
    SELECT batch_id, row_number() OVER (ORDER BY received_at, batch_id)::INTEGER AS run_number,
        count(*) AS staged_rows, NOT bool_or(unloadable) AS loaded
    FROM staged JOIN deliveries USING (batch_id) GROUP BY batch_id, received_at
), demographics AS (
    SELECT min(run_number) AS first_run FROM staged JOIN runs USING (batch_id)
    WHERE loaded AND demographic NOT IN (
        SELECT [lower(trim(x, ' ')) FOR x IN [gender, race_ethnicity, parental_education]]
        FROM dim_demographics)
    GROUP BY demographic
), interventions AS (
    SELECT min(run_number) AS first_run FROM staged JOIN runs USING (batch_id)
    WHERE loaded AND intervention NOT IN (
        SELECT [lower(trim(x, ' ')) FOR x IN [lunch_type, test_preparation_course]]
        FROM dim_interventions)
    GROUP BY intervention
)
SELECT batch_id, run_number, if(loaded, 'loaded', 'rolled_back') AS outcome, staged_rows,
    (SELECT count(*) FROM demographics WHERE first_run = run_number) AS new_demographics,
    (SELECT count(*) FROM interventions WHERE first_run = run_number) AS new_interventions,
    coalesce(
        (SELECT arg_max(e.staged_rows, e.run_number) FROM runs e
         WHERE e.loaded AND e.run_number <= runs.run_number),
        (SELECT count(*) FROM fact_scores)) AS fact_rows_after
FROM runs
