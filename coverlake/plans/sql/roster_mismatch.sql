-- Raw employee rows per company against the targets, graded on the unrounded deviation.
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
