-- Gaps by day expansion: every covered day of each (company, plan type), then
-- holes of more than 7 days between consecutive covered days.
WITH v AS (
    SELECT company_ein, plan_type, carrier_name, start_date, end_date
    FROM plans
    WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
),
days AS (
    SELECT DISTINCT company_ein, plan_type,
           CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM v
),
nxt AS (
    SELECT company_ein, plan_type, d, lead(d) OVER (PARTITION BY company_ein, plan_type ORDER BY d) AS nd
    FROM days
),
g AS (
    SELECT company_ein, plan_type, CAST(d + 1 AS DATE) AS gap_start, CAST(nd - 1 AS DATE) AS gap_end,
           CAST(nd - d - 1 AS INTEGER) AS gap_length_days
    FROM nxt WHERE nd - d - 1 > 7
)
SELECT g.company_ein, g.plan_type, g.gap_start, g.gap_end, g.gap_length_days,
       (SELECT max(carrier_name) FROM v WHERE v.company_ein = g.company_ein AND v.plan_type = g.plan_type
           AND v.end_date = g.gap_start - 1) AS previous_carrier,
       (SELECT min(carrier_name) FROM v WHERE v.company_ein = g.company_ein AND v.plan_type = g.plan_type
           AND v.start_date = g.gap_end + 1) AS next_carrier
FROM g
