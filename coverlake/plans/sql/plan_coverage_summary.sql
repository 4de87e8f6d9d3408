-- Coverage per company and plan type from the set of covered days.
WITH v AS (SELECT company_ein, plan_type, carrier_name, start_date, end_date, loaded_at FROM plans
    WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
days AS (
    SELECT DISTINCT company_ein, plan_type,
           CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM v
),
holes AS (
    SELECT company_ein, plan_type, lead(d) OVER (PARTITION BY company_ein, plan_type ORDER BY d) - d - 1 AS hole FROM days
),
agg AS (
    SELECT company_ein, plan_type, min(d) AS first_day, max(d) AS last_day, count(*) AS covered_days FROM days GROUP BY ALL
),
g AS (SELECT company_ein, plan_type, count(*) FILTER (WHERE hole > 7) AS gap_count FROM holes GROUP BY ALL),
c AS (SELECT company_ein, plan_type, count(DISTINCT carrier_name) AS carrier_count FROM v GROUP BY ALL)
SELECT agg.company_ein, agg.plan_type, first_day, last_day, CAST(covered_days AS BIGINT) AS covered_days,
       CAST(last_day - first_day + 1 - covered_days AS BIGINT) AS uncovered_days,
       CAST(gap_count AS BIGINT) AS gap_count, CAST(carrier_count AS BIGINT) AS carrier_count
FROM agg JOIN g USING (company_ein, plan_type) JOIN c USING (company_ein, plan_type)
