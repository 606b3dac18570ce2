-- Migrate without merging, merge, and migrate again; each dimension after each attempt.
WITH members AS (
    SELECT 'demographics' AS dimension,
        [lower(trim(x, ' ')) FOR x IN [gender, race_ethnicity, parental_education]] AS texts,
        (SELECT count(*) FROM legacy_facts f WHERE f.demographic_id = m.demographic_id) AS facts
    FROM legacy_demographics m
    UNION ALL
    SELECT 'interventions', [lower(trim(x, ' ')) FOR x IN [lunch_type, test_preparation_course]],
        (SELECT count(*) FROM legacy_facts f WHERE f.intervention_id = m.intervention_id)
    FROM dim_interventions m
), attempts AS (
    FROM (VALUES (1), (2)) a(attempt), (VALUES ('demographics'), ('interventions')) d(dimension)
), natural_keys AS (
    SELECT attempt, dimension, if(attempt = 1, count(*), 1) AS size, sum(facts) AS facts
    FROM attempts JOIN members USING (dimension) GROUP BY attempt, dimension, texts
)
SELECT attempt, dimension, if(max(size) > 1, 'stopped', 'unique') AS outcome,
    coalesce(sum(size), 0)::BIGINT AS members, count(*) FILTER (size > 1) AS duplicate_keys,
    coalesce(sum(facts) FILTER (size > 1), 0)::BIGINT AS facts_on_duplicates,
    coalesce(sum(facts), 0)::BIGINT AS linked_facts,
    (SELECT count(*) FROM legacy_facts) AS batch_ids,
    (SELECT max(TIMESTAMP '2026-07-01 06:00:00') FROM legacy_facts) AS last_load_date
FROM attempts LEFT JOIN natural_keys USING (attempt, dimension)
GROUP BY attempt, dimension
