-- Segments between consecutive boundaries, joined to every plan containing them.
WITH v AS (SELECT company_ein, plan_type, carrier_name, start_date, end_date, loaded_at FROM plans
    WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
b AS (
    SELECT DISTINCT company_ein, plan_type, start_date AS d FROM v
    UNION SELECT DISTINCT company_ein, plan_type, CAST(end_date + 1 AS DATE) FROM v
),
s AS (
    SELECT company_ein, plan_type, d AS seg_start,
           CAST(lead(d) OVER (PARTITION BY company_ein, plan_type ORDER BY d) - 1 AS DATE) AS seg_end
    FROM b
)
SELECT s.company_ein, s.plan_type, s.seg_start, s.seg_end, v.carrier_name, count(*) AS plan_count
FROM s JOIN v ON v.company_ein = s.company_ein AND v.plan_type = s.plan_type
    AND v.start_date <= s.seg_start AND v.end_date >= s.seg_end
WHERE s.seg_end IS NOT NULL
GROUP BY ALL
