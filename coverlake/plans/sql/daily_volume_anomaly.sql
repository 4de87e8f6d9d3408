WITH d AS (
    SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, count(*) AS rows_loaded FROM claims GROUP BY 1
),
b AS (
    SELECT d.load_day, d.rows_loaded,
           CAST(coalesce((SELECT sum(p.rows_loaded) FROM d p WHERE p.load_day BETWEEN d.load_day - 7 AND d.load_day - 1), 0) AS DOUBLE) / 7 AS baseline
    FROM d
)
SELECT load_day, rows_loaded, baseline,
       CASE WHEN baseline <> 0 THEN rows_loaded / baseline END AS ratio,
       coalesce(CASE WHEN baseline <> 0 THEN rows_loaded / baseline > 10 OR rows_loaded / baseline < 0.1 END, false) AS is_anomaly
FROM b
