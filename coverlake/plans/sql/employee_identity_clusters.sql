-- Components by recursive reachability over person-email links.
WITH RECURSIVE links AS (
    SELECT DISTINCT person_id, lower(trim(email)) AS email FROM employees WHERE contains(lower(trim(email)), '@')
),
pairs AS (
    SELECT DISTINCT a.person_id AS p, b.person_id AS q FROM links a JOIN links b USING (email)
),
reach(p, q) AS (
    SELECT p, q FROM pairs
    UNION
    SELECT reach.p, pairs.q FROM reach JOIN pairs ON pairs.p = reach.q
),
comp AS (SELECT p AS person_id, min(q) AS cluster_id FROM reach GROUP BY p),
people AS (SELECT DISTINCT person_id FROM employees),
labelled AS (
    SELECT people.person_id, coalesce(comp.cluster_id, people.person_id) AS cluster_id
    FROM people LEFT JOIN comp USING (person_id)
)
SELECT person_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled
