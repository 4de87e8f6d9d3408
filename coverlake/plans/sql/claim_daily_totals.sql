SELECT company_ein, service_date, count(*) AS claim_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS daily_cost
FROM claims WHERE company_ein IS NOT NULL AND service_date IS NOT NULL
GROUP BY company_ein, service_date
