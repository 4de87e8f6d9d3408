WITH known AS (SELECT company_ein FROM domain_lookup UNION SELECT company_ein FROM headcount_targets),
used AS (
    SELECT 'plans' AS table_name, company_ein FROM plans
    UNION ALL SELECT 'claims', company_ein FROM claims
    UNION ALL SELECT 'employees', company_ein FROM employees
)
SELECT table_name, company_ein, count(*) AS row_count
FROM used WHERE company_ein IS NOT NULL AND company_ein NOT IN (SELECT company_ein FROM known)
GROUP BY table_name, company_ein
