WITH p AS (SELECT *, (SELECT CAST(max(loaded_at) AT TIME ZONE 'UTC' AS DATE) FROM employees) AS as_of FROM ({{employment}})),
t AS MATERIALIZED (SELECT industry, coalesce(left_on <= as_of, false) AS gone,
      CAST(CASE WHEN left_on <= as_of THEN left_on ELSE as_of END - start_date AS INTEGER) AS days FROM p WHERE start_date <= as_of),
e AS (SELECT industry, days, count(*) AS leavers FROM t WHERE gone GROUP BY ALL),
r AS MATERIALIZED (SELECT e.*, (SELECT count(*) FROM t WHERE t.industry IS NOT DISTINCT FROM e.industry AND t.days >= e.days) AS at_risk FROM e)
SELECT industry, days AS tenure_days, leavers, at_risk,
       (SELECT product(1 - q.leavers / q.at_risk) FROM r q WHERE q.industry IS NOT DISTINCT FROM r.industry AND q.days <= r.days) AS retained
FROM r
