WITH v AS (
    SELECT * FROM plans
    WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
),
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC, batch_id DESC, amount DESC NULLS LAST,
                                  company_ein DESC NULLS LAST, service_date DESC NULLS LAST, claim_type DESC NULLS LAST) AS rn
        FROM claims
    ) WHERE rn = 1
),
days AS (
    SELECT DISTINCT company_ein, plan_type,
           CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM v
),
holes AS (
    SELECT company_ein, lead(d) OVER (PARTITION BY company_ein, plan_type ORDER BY d) - d - 1 AS hole FROM days
),
keys AS (
    SELECT company_ein FROM plans UNION SELECT company_ein FROM claims UNION SELECT company_ein FROM employees
)
SELECT k.company_ein,
       (SELECT count(DISTINCT person_id) FROM employees e WHERE e.company_ein = k.company_ein) AS people,
       (SELECT count(DISTINCT plan_type) FROM v WHERE v.company_ein = k.company_ein) AS plan_types,
       (SELECT count(*) FROM cur WHERE cur.company_ein = k.company_ein) AS claim_count,
       (SELECT CAST(sum(amount) AS DECIMAL(28,2)) FROM cur WHERE cur.company_ein = k.company_ein) AS claim_cost,
       (SELECT count(*) FROM holes h WHERE h.company_ein = k.company_ein AND h.hole > 7) AS gap_count
FROM keys k WHERE k.company_ein IS NOT NULL
