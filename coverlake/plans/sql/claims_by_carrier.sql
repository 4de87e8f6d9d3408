WITH v AS (SELECT company_ein, plan_type, carrier_name, start_date, end_date FROM plans
    WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
c AS (SELECT row_number() OVER () AS rid, * FROM claims WHERE company_ein IS NOT NULL AND claim_type IS NOT NULL AND service_date IS NOT NULL),
a AS (
    SELECT c.claim_id, c.amount, c.service_date, c.claim_type, v.carrier_name,
           row_number() OVER (PARTITION BY c.rid ORDER BY v.start_date DESC, v.carrier_name) AS rn
    FROM c JOIN v ON v.company_ein = c.company_ein AND v.plan_type = c.claim_type
        AND c.service_date BETWEEN v.start_date AND v.end_date
)
SELECT carrier_name, claim_type AS plan_type, CAST(date_trunc('month', service_date) AS DATE) AS service_month,
       count(*) AS claim_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM a WHERE rn = 1 GROUP BY ALL
