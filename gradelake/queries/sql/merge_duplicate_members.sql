-- Merge the old warehouse's duplicate demographics; each survivor with its facts.
WITH members AS (
    SELECT *,
        min(demographic_id) OVER (PARTITION BY
            [lower(trim(x, ' ')) FOR x IN [gender, race_ethnicity, parental_education]]) AS lowest,
        (SELECT count(*) FROM legacy_facts f WHERE f.demographic_id = d.demographic_id) AS facts
    FROM legacy_demographics d
)
SELECT demographic_id, gender, race_ethnicity, parental_education,
    count(*) OVER (PARTITION BY lowest) - 1 AS members_removed, facts AS facts_before,
    (sum(facts) OVER (PARTITION BY lowest))::BIGINT AS facts_after
FROM members
QUALIFY demographic_id = lowest
