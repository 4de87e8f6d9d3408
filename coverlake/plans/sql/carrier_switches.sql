-- Stitched periods (by day expansion) ordered per company and plan type; pairs whose carriers differ.
WITH v AS (SELECT company_ein, plan_type, carrier_name, start_date, end_date, loaded_at FROM plans
    WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
days AS (
    SELECT DISTINCT company_ein, plan_type, carrier_name,
           CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM v
),
runs AS (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY company_ein, plan_type, carrier_name ORDER BY d) AS INTEGER) AS grp
    FROM days
),
st AS (
    SELECT company_ein, plan_type, carrier_name, min(d) AS start_date, max(d) AS end_date
    FROM runs GROUP BY company_ein, plan_type, carrier_name, grp
),
p AS (
    SELECT company_ein, plan_type,
           lag(carrier_name) OVER w AS from_carrier, lag(end_date) OVER w AS from_end,
           carrier_name AS to_carrier, start_date AS to_start
    FROM st WINDOW w AS (PARTITION BY company_ein, plan_type ORDER BY start_date, end_date, carrier_name)
)
SELECT company_ein, plan_type, from_carrier, from_end, to_carrier, to_start,
       CAST(to_start - from_end - 1 AS INTEGER) AS gap_days
FROM p WHERE from_carrier IS NOT NULL AND from_carrier <> to_carrier
