WITH f AS (
    SELECT 'fct_claims' AS table_name, company_ein FROM ({{current_claims}})
    UNION ALL SELECT 'fct_employees', company_ein FROM ({{fct_employees}})
    UNION ALL SELECT 'fct_plans', company_ein FROM (SELECT DISTINCT company_ein, plan_type, carrier_name, start_date, end_date FROM plans
        WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL AND start_date <= end_date)
),
i AS (
    SELECT 'fct_claims' AS table_name, count(*) AS rows_in, 0 AS rejected_rows FROM claims UNION ALL SELECT 'fct_employees', count(*), 0 FROM employees
    UNION ALL SELECT 'fct_plans', count(*), count(*) FILTER (WHERE NOT coalesce(company_ein IS NOT NULL AND plan_type IS NOT NULL
        AND carrier_name IS NOT NULL AND start_date <= end_date, false)) FROM plans
),
k AS (SELECT company_ein FROM domain_lookup UNION SELECT company_ein FROM headcount_targets UNION SELECT company_ein FROM enrich_responses)
SELECT table_name, rows_in, count(*) AS rows_out, rejected_rows, rows_in - rejected_rows - count(*) AS merged_rows,
       count(*) FILTER (WHERE company_ein IS NULL) AS no_employer,
       count(*) FILTER (WHERE company_ein IS NOT NULL AND company_ein NOT IN (SELECT company_ein FROM k WHERE company_ein IS NOT NULL)) AS unknown_employer
FROM f JOIN i USING (table_name) GROUP BY table_name, rows_in, rejected_rows
