WITH p AS (SELECT company_ein, industry, count(*) AS people FROM ({{fct_employees}}) WHERE company_ein IS NOT NULL AND industry IS NOT NULL GROUP BY ALL),
c AS (SELECT company_ein, sum(amount) AS cost FROM ({{current_claims}}) GROUP BY ALL),
r AS (SELECT p.*, CAST(coalesce(cost, 0) AS DECIMAL(28,2)) AS claim_cost, CAST(coalesce(cost, 0) AS DOUBLE) / people AS cost_per_person
      FROM p LEFT JOIN c ON c.company_ein = p.company_ein),
m AS (SELECT industry, count(*) AS industry_employers, median(cost_per_person) AS industry_median FROM r GROUP BY ALL)
SELECT company_ein, industry, people, claim_cost, cost_per_person, industry_employers, industry_median,
       CASE WHEN industry_median > 0 THEN cost_per_person / industry_median END AS ratio_to_median
FROM r JOIN m USING (industry)
