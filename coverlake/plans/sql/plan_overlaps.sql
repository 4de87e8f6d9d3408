-- Carrier sets per covered day, then runs of consecutive days with the same set of two or more.
WITH v AS (SELECT company_ein, plan_type, carrier_name, start_date, end_date, loaded_at FROM plans
    WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
days AS (
    SELECT DISTINCT company_ein, plan_type, carrier_name,
           CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM v
),
sets AS (
    SELECT company_ein, plan_type, d, list_sort(list(carrier_name)) AS carriers
    FROM days GROUP BY company_ein, plan_type, d HAVING count(*) >= 2
),
marked AS (
    SELECT *, CASE WHEN lag(d) OVER w = d - 1 AND lag(carriers) OVER w = carriers THEN 0 ELSE 1 END AS new_run
    FROM sets WINDOW w AS (PARTITION BY company_ein, plan_type ORDER BY d)
),
runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY company_ein, plan_type ORDER BY d ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
)
SELECT company_ein, plan_type, min(d) AS overlap_start, max(d) AS overlap_end, any_value(carriers) AS carriers,
       CAST(max(d) - min(d) + 1 AS INTEGER) AS days
FROM runs GROUP BY company_ein, plan_type, run
