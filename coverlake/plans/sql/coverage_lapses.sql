WITH v AS (SELECT * FROM plans WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL AND start_date <= end_date),
d AS (SELECT CAST(max(loaded_at) AT TIME ZONE 'UTC' AS DATE) AS as_of FROM plans)
SELECT company_ein, plan_type, end_date AS last_covered_day, max(carrier_name) AS last_carrier, CAST(as_of - end_date AS INTEGER) AS uncovered_days
FROM v, d WHERE end_date < as_of
  AND NOT EXISTS (SELECT 1 FROM v w WHERE w.company_ein = v.company_ein AND w.plan_type = v.plan_type AND w.end_date > v.end_date)
GROUP BY ALL
