-- Company-days per carrier against all covered company-days, per plan type and year.
WITH v AS (SELECT company_ein, plan_type, carrier_name, start_date, end_date, loaded_at FROM plans
    WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
days AS (
    SELECT DISTINCT company_ein, plan_type, carrier_name,
           CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM v
),
per_carrier AS (
    SELECT plan_type, CAST(year(d) AS INTEGER) AS year, carrier_name, count(*) AS company_days FROM days GROUP BY ALL
),
total AS (
    SELECT plan_type, CAST(year(d) AS INTEGER) AS year, count(*) AS n
    FROM (SELECT DISTINCT company_ein, plan_type, d FROM days) GROUP BY ALL
)
SELECT p.plan_type, p.year, p.carrier_name, CAST(p.company_days AS BIGINT) AS company_days,
       CAST(p.company_days AS DOUBLE) / t.n AS share
FROM per_carrier p JOIN total t USING (plan_type, year)
