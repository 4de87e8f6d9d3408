WITH l AS (
    SELECT 'plans' AS source, max(loaded_at) AS last_loaded_at, 336.0 AS lim FROM plans
    UNION ALL SELECT 'claims', max(loaded_at), 48.0 FROM claims
    UNION ALL SELECT 'employees', max(loaded_at), 1488.0 FROM employees
),
a AS (SELECT max(last_loaded_at) AS as_of FROM l)
SELECT source, last_loaded_at,
       CAST(epoch_us(a.as_of) - epoch_us(last_loaded_at) AS DOUBLE) / 3600000000.0 AS lag_hours,
       CAST(epoch_us(a.as_of) - epoch_us(last_loaded_at) AS DOUBLE) / 3600000000.0 > lim AS is_stale
FROM l, a
