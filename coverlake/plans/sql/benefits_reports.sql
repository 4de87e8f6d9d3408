-- Row counts of the three reports, each as its own statement defines it.
SELECT 'gaps' AS report, count(*) AS row_count FROM (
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
SELECT g.company_ein, g.gap_start, g.gap_end, g.gap_length_days,
       (SELECT max(carrier_name) FROM v WHERE v.company_ein = g.company_ein AND v.plan_type = g.plan_type
           AND v.end_date = g.gap_start - 1) AS previous_carrier,
       (SELECT min(carrier_name) FROM v WHERE v.company_ein = g.company_ein AND v.plan_type = g.plan_type
           AND v.start_date = g.gap_end + 1) AS next_carrier
FROM g
)
UNION ALL
SELECT 'spikes' AS report, count(*) AS row_count FROM (
WITH c AS (
    SELECT company_ein, service_date, amount FROM claims
    WHERE company_ein IS NOT NULL AND service_date IS NOT NULL
),
days AS (SELECT DISTINCT company_ein, service_date AS d FROM c),
w AS (
    SELECT days.company_ein, days.d,
           sum(CASE WHEN c.service_date BETWEEN days.d - 89 AND days.d THEN c.amount END) AS cur,
           sum(CASE WHEN c.service_date BETWEEN days.d - 179 AND days.d - 90 THEN c.amount END) AS prev
    FROM days JOIN c ON c.company_ein = days.company_ein
        AND c.service_date BETWEEN days.d - 179 AND days.d
    GROUP BY days.company_ein, days.d
)
SELECT company_ein, CAST(d - 89 AS DATE) AS window_start, d AS window_end,
       CAST(prev AS DECIMAL(28,2)) AS prev_90d_cost, CAST(cur AS DECIMAL(28,2)) AS current_90d_cost,
       CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) AS pct_change
FROM w
WHERE prev > 0 AND cur - prev > 2 * prev
)
UNION ALL
SELECT 'roster' AS report, count(*) AS row_count FROM (
WITH o AS (
    SELECT company_ein, count(*) AS observed FROM employees WHERE company_ein IS NOT NULL GROUP BY company_ein
),
j AS (
    SELECT t.company_ein, t.expected, coalesce(o.observed, 0) AS observed
    FROM headcount_targets t LEFT JOIN o ON o.company_ein = t.company_ein
),
v AS (
    SELECT *, CASE WHEN expected <> 0
                   THEN CAST(abs(observed - expected) AS DECIMAL(38,12)) * 100 / CAST(expected AS DECIMAL(38,12)) END AS v
    FROM j
)
SELECT company_ein AS company_name, CAST(expected AS BIGINT) AS expected, CAST(observed AS BIGINT) AS observed,
       CAST(round(v, 2) AS DOUBLE) AS pct_diff,
       CASE WHEN v < 20 THEN 'Low'
            WHEN v >= 20 AND v <= 49 THEN 'Medium'
            WHEN v >= 50 AND v <= 100 THEN 'High'
            ELSE 'Critical' END AS severity
FROM v
)
