-- Spikes with the two windows written as band sums over the counted claims.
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
