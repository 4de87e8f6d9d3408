-- Windows written as band joins around each claim day.
WITH c AS (SELECT company_ein, service_date AS d, claim_type, amount FROM claims WHERE company_ein IS NOT NULL AND service_date IS NOT NULL),
days AS (SELECT DISTINCT company_ein, d FROM c),
w AS (
    SELECT days.company_ein, days.d, sum(amount) FILTER (WHERE c.d > days.d - 90) AS cur, sum(amount) FILTER (WHERE c.d <= days.d - 90) AS prev,
           max(amount) FILTER (WHERE c.d > days.d - 90) AS largest
    FROM days JOIN c ON c.company_ein = days.company_ein AND c.d BETWEEN days.d - 179 AND days.d GROUP BY ALL
),
flagged AS (SELECT *, coalesce(prev > 0 AND cur - prev > 2 * prev, false) AS spike FROM w),
numbered AS (SELECT *, row_number() OVER (PARTITION BY company_ein ORDER BY d) - row_number() OVER (PARTITION BY company_ein, spike ORDER BY d) AS run
             FROM flagged),
pct AS (SELECT *, CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) AS change FROM numbered WHERE spike),
peaks AS (SELECT *, row_number() OVER (PARTITION BY company_ein, run ORDER BY change DESC, d) AS rn,
                 min(d) OVER (PARTITION BY company_ein, run) AS first_day, max(d) OVER (PARTITION BY company_ein, run) AS last_day,
                 count(*) OVER (PARTITION BY company_ein, run) AS spike_days FROM pct),
p AS (SELECT * FROM peaks WHERE rn = 1),
t AS (
    SELECT p.company_ein, p.d, c.claim_type, coalesce(sum(amount) FILTER (WHERE c.d > p.d - 90), 0)
           - coalesce(sum(amount) FILTER (WHERE c.d <= p.d - 90), 0) AS rise
    FROM p JOIN c ON c.company_ein = p.company_ein AND c.d BETWEEN p.d - 179 AND p.d GROUP BY ALL
),
top AS (SELECT *, row_number() OVER (PARTITION BY company_ein, d ORDER BY rise DESC, claim_type NULLS LAST) AS rn FROM t)
SELECT p.company_ein, first_day, last_day, spike_days, p.d AS peak_day, change AS peak_pct_change, claim_type AS top_type,
       CAST(rise AS DECIMAL(28,2)) AS top_type_increase, CAST(largest AS DOUBLE) / CAST(cur AS DOUBLE) AS top_claim_share
FROM p JOIN top ON top.company_ein = p.company_ein AND top.d = p.d AND top.rn = 1
