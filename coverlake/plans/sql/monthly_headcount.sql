WITH p AS MATERIALIZED ({{employment}}),
d AS (SELECT CAST(max(loaded_at) AT TIME ZONE 'UTC' AS DATE) AS as_of FROM employees),
s AS (SELECT company_ein, date_trunc('month', CAST(min(start_date) AS TIMESTAMP)) AS first, CAST(any_value(as_of) AS TIMESTAMP) AS last
      FROM p, d GROUP BY company_ein),
m AS (SELECT company_ein, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM s)
SELECT company_ein, month, count(*) FILTER (WHERE date_trunc('month', start_date) = month) AS hires,
       count(*) FILTER (WHERE date_trunc('month', left_on) = month) AS leavers,
       count(*) FILTER (WHERE start_date <= last_day(month) AND (left_on IS NULL OR left_on > last_day(month))) AS headcount
FROM m JOIN p USING (company_ein), d WHERE last_day(month) < as_of GROUP BY ALL
