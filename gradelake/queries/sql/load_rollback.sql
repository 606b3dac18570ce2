-- Try to load the staged batch and then all of silver; the state of gold after each attempt.
WITH staged AS (
    SELECT attempt, coalesce(math_score < 50 OR reading_score < 50, false) AS at_risk,
        [lower(trim(x, ' ')) FOR x IN [gender, race_ethnicity, parental_education]] AS demographic,
        [lower(trim(x, ' ')) FOR x IN [lunch_type, test_preparation_course]] AS intervention,
        (gender IS NULL OR race_ethnicity IS NULL OR parental_education IS NULL
         OR lunch_type IS NULL OR test_preparation_course IS NULL
         OR length(trim(gender, ' ')) > 50 OR length(trim(race_ethnicity, ' ')) > 50
         OR length(trim(parental_education, ' ')) > 100 OR length(trim(lunch_type, ' ')) > 50
         OR length(trim(test_preparation_course, ' ')) > 50
         OR greatest(math_score, reading_score, writing_score, 0) >= 2147483648
         OR least(math_score, reading_score, writing_score, 0) <= -2147483649) AS unloadable
    FROM (SELECT 1 AS attempt, * FROM staging_scores
          UNION ALL BY NAME SELECT 2 AS attempt, * FROM silver_scores)
), attempts AS (
    SELECT attempt, attempt NOT IN (SELECT attempt FROM staged WHERE unloadable) AS loaded
    FROM (VALUES (1), (2)) t(attempt)
), accepted AS (
    SELECT * FROM staged JOIN attempts USING (attempt) WHERE loaded
), facts AS (
    SELECT 0 AS attempt, coalesce(math_score < 50 OR reading_score < 50, false) AS at_risk
    FROM fact_scores
    UNION ALL SELECT attempt, at_risk FROM accepted
), states AS (
    SELECT *, coalesce(max(attempt) FILTER (loaded) OVER (ORDER BY attempt), 0) AS shown
    FROM attempts
)
SELECT attempt, if(loaded, 'loaded', 'rolled_back') AS outcome,
    (SELECT count(*) FROM dim_demographics) + (
        SELECT count(DISTINCT demographic) FROM accepted a
        WHERE a.attempt <= s.attempt AND demographic NOT IN (
            SELECT [lower(trim(x, ' ')) FOR x IN [gender, race_ethnicity, parental_education]]
            FROM dim_demographics)) AS demographic_members,
    (SELECT count(*) FROM dim_interventions) + (
        SELECT count(DISTINCT intervention) FROM accepted a
        WHERE a.attempt <= s.attempt AND intervention NOT IN (
            SELECT [lower(trim(x, ' ')) FOR x IN [lunch_type, test_preparation_course]]
            FROM dim_interventions)) AS intervention_members,
    (SELECT count(*) FROM facts f WHERE f.attempt = shown) AS fact_rows,
    (SELECT count(*) FROM facts f WHERE f.attempt = shown AND at_risk) AS at_risk_facts
FROM states s
