WITH h AS (SELECT company_ein, year(month) AS y, sum(headcount) AS pm, bool_or(month(month) = 12) AS over FROM ({{monthly_headcount}}) GROUP BY ALL),
c AS (SELECT company_ein, year(service_date) AS y, sum(amount) AS cost, count(*) AS n FROM ({{current_claims}}) WHERE amount IS NOT NULL GROUP BY ALL),
j AS MATERIALIZED (SELECT h.company_ein, h.y, pm, over, CAST(cost AS DOUBLE) AS cost, CAST(cost AS DECIMAL(28,2)) AS exact, n
      FROM h JOIN c ON c.company_ein = h.company_ein AND c.y = h.y WHERE cost > 0 AND pm > 0)
SELECT a.company_ein, CAST(a.y AS INTEGER) AS year, a.exact AS claim_cost, b.exact AS prev_claim_cost, a.cost / b.cost AS cost_ratio,
       a.pm / b.pm AS people_ratio, (a.n / a.pm) / (b.n / b.pm) AS use_ratio, (a.cost / a.n) / (b.cost / b.n) AS price_ratio
FROM j a JOIN j b ON b.company_ein = a.company_ein AND b.y = a.y - 1 WHERE a.over
