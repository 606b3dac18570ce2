-- The old demographics that have several members, and the facts a merge would repoint.
WITH members AS (
    SELECT *,
        min(demographic_id) OVER (PARTITION BY
            [lower(trim(x, ' ')) FOR x IN [gender, race_ethnicity, parental_education]]) AS lowest,
        (SELECT count(*) FROM legacy_facts f WHERE f.demographic_id = d.demographic_id) AS facts
    FROM legacy_demographics d
)
SELECT lower(trim(gender, ' ')) AS gender, lower(trim(race_ethnicity, ' ')) AS race_ethnicity,
    lower(trim(parental_education, ' ')) AS parental_education, count(*) AS members,
    count(DISTINCT (m.gender, m.race_ethnicity, m.parental_education)) AS spellings,
    min(lowest) AS lowest_id, sum(facts)::BIGINT AS fact_rows,
    sum(if(demographic_id = lowest, 0, facts))::BIGINT AS facts_to_repoint
FROM members m
GROUP BY 1, 2, 3 HAVING count(*) > 1
