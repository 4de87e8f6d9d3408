WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY batch_id DESC, source_file DESC, source_line DESC) AS rn
    FROM employees
),
last AS (SELECT * FROM ranked WHERE rn = 1),
people AS (
    SELECT last.person_id, coalesce(NULLIF(last.company_ein, ''), d.company_ein) AS company_ein,
           CASE WHEN regexp_matches(trim(last.start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?$')
                THEN CAST(try_strptime(substr(trim(last.start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS hired
    FROM last LEFT JOIN domain_lookup d
        ON d.domain = CASE WHEN contains(last.email, '@') THEN split_part(last.email, '@', 2) END
),
v AS (
    SELECT * FROM plans
    WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
),
covered AS (
    SELECT DISTINCT company_ein, plan_type, CAST(m AS DATE) AS month
    FROM v, LATERAL (SELECT unnest(generate_series(date_trunc('month', v.start_date), date_trunc('month', v.end_date), INTERVAL 1 MONTH)) AS m)
),
counted AS (
    SELECT c.company_ein, c.plan_type, c.month,
           (SELECT count(*) FROM people p WHERE p.company_ein = c.company_ein AND p.hired IS NOT NULL
               AND p.hired < c.month + INTERVAL 1 MONTH) AS members
    FROM covered c
),
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id
            ORDER BY loaded_at DESC, batch_id DESC, amount DESC NULLS LAST,
                     company_ein DESC NULLS LAST, service_date DESC NULLS LAST, claim_type DESC NULLS LAST) AS rn
        FROM claims) WHERE rn = 1
),
monthly AS (
    SELECT company_ein, claim_type AS plan_type, CAST(date_trunc('month', service_date) AS DATE) AS month,
           count(*) AS claims, sum(amount) AS amount
    FROM cur WHERE company_ein IS NOT NULL AND claim_type IS NOT NULL AND service_date IS NOT NULL
    GROUP BY ALL
)
SELECT c.company_ein, c.plan_type, count(*) AS covered_months, sum(c.members) AS member_months,
       coalesce(sum(m.claims), 0) AS claim_count, coalesce(sum(m.amount), 0) AS total_amount,
       CAST(coalesce(sum(m.amount), 0) AS DOUBLE) / sum(c.members) AS cost_per_member_month
FROM counted c LEFT JOIN monthly m USING (company_ein, plan_type, month)
WHERE c.members > 0
GROUP BY c.company_ein, c.plan_type
