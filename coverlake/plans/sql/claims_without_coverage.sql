WITH v AS (SELECT company_ein, plan_type, carrier_name, start_date, end_date FROM plans
    WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
c AS (SELECT * FROM claims WHERE company_ein IS NOT NULL AND claim_type IS NOT NULL AND service_date IS NOT NULL)
SELECT claim_id, company_ein, claim_type, service_date, amount, loaded_at,
       CASE WHEN NOT EXISTS (SELECT 1 FROM v WHERE v.company_ein = c.company_ein AND v.plan_type = c.claim_type)
            THEN 'no plan' ELSE 'not covered on date' END AS reason
FROM c
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.company_ein = c.company_ein AND v.plan_type = c.claim_type
                     AND c.service_date BETWEEN v.start_date AND v.end_date)
