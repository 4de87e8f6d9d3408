WITH c AS (
    SELECT service_date, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - service_date AS lag FROM claims
    WHERE service_date IS NOT NULL
)
SELECT CAST(date_trunc('month', service_date) AS DATE) AS service_month, count(*) AS claim_rows,
       count(*) FILTER (WHERE lag > 30) AS late_30, count(*) FILTER (WHERE lag > 90) AS late_90,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM c GROUP BY 1
