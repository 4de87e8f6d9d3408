-- The gap report computed again after every load, then the first load that shows each gap and the next that does not.
WITH v AS (
    SELECT DISTINCT company_ein, plan_type, start_date AS s, end_date AS e, batch_id FROM plans
    WHERE company_ein IS NOT NULL AND plan_type IS NOT NULL AND carrier_name IS NOT NULL AND start_date <= end_date
),
loads AS (SELECT DISTINCT batch_id AS b FROM plans),
known AS (
    SELECT b, company_ein, plan_type, s, max(e) OVER (PARTITION BY b, company_ein, plan_type ORDER BY s, e
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM v JOIN loads ON batch_id <= b
),
gaps AS (SELECT DISTINCT b, company_ein, plan_type, CAST(m + 1 AS DATE) AS gap_start, CAST(s - 1 AS DATE) AS gap_end FROM known WHERE s - m - 1 > 7),
seen AS (SELECT company_ein, plan_type, gap_start, gap_end, min(b) AS first_batch_id, max(b) AS last FROM gaps GROUP BY ALL)
SELECT company_ein, plan_type, gap_start, gap_end, CAST(gap_end - gap_start + 1 AS INTEGER) AS gap_length_days, first_batch_id,
       (SELECT min(b) FROM loads WHERE b > last) AS closed_batch_id
FROM seen
