-- Both windows as band sums over the counted claims of the company.
WITH c AS (
    SELECT company_ein, service_date, amount FROM claims
    WHERE company_ein IS NOT NULL AND service_date IS NOT NULL
),
days AS (SELECT DISTINCT company_ein, service_date AS d FROM c)
SELECT days.company_ein, CAST(days.d - 89 AS DATE) AS window_start, days.d AS window_end,
       CAST(sum(CASE WHEN c.service_date BETWEEN days.d - 89 AND days.d THEN c.amount END) AS DECIMAL(28,2)) AS current_90d_cost,
       CAST(sum(CASE WHEN c.service_date BETWEEN days.d - 179 AND days.d - 90 THEN c.amount END) AS DECIMAL(28,2)) AS prev_90d_cost
FROM days JOIN c ON c.company_ein = days.company_ein AND c.service_date BETWEEN days.d - 179 AND days.d
GROUP BY days.company_ein, days.d
