WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY batch_id DESC, source_file DESC, source_line DESC) AS rn
    FROM employees
),
last AS (SELECT * FROM ranked WHERE rn = 1),
people AS (
    SELECT last.person_id, coalesce(NULLIF(last.company_ein, ''), d.company_ein) AS company_ein,
           CASE WHEN regexp_matches(trim(last.start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?$')
                THEN CAST(try_strptime(substr(trim(last.start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS start_date
    FROM last LEFT JOIN domain_lookup d
        ON d.domain = CASE WHEN contains(last.email, '@') THEN split_part(last.email, '@', 2) END
),
v AS (
    SELECT * FROM plans
    WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date AND plan_type = 'Medical'
),
c AS (
    SELECT p.person_id, p.company_ein, p.start_date,
           CASE WHEN p.company_ein IS NOT NULL AND p.start_date IS NOT NULL THEN (SELECT count(*) FROM v WHERE v.company_ein = p.company_ein
               AND p.start_date BETWEEN v.start_date AND v.end_date) END AS plans_in_force,
           EXISTS (SELECT 1 FROM v WHERE v.company_ein = p.company_ein) AS has_plan
    FROM people p
)
SELECT person_id, company_ein, start_date, plans_in_force,
       CASE WHEN plans_in_force IS NULL THEN 'unknown' WHEN plans_in_force > 0 THEN 'covered' WHEN has_plan THEN 'not covered on date' ELSE 'no plan' END AS status
FROM c
