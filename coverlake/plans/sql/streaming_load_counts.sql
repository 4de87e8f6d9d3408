SELECT time_bucket(INTERVAL 1 HOUR, loaded_at) AS window_start, count(*) AS rows,
       count(DISTINCT company_ein) AS companies
FROM claims GROUP BY 1
