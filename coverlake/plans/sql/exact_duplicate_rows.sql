SELECT 'plans' AS table_name, (SELECT count(*) FROM plans) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM plans)) AS distinct_rows,
       (SELECT count(*) FROM plans) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plans)) AS repeated_rows
UNION ALL
SELECT 'claims', (SELECT count(*) FROM claims), (SELECT count(*) FROM (SELECT DISTINCT * FROM claims)),
       (SELECT count(*) FROM claims) - (SELECT count(*) FROM (SELECT DISTINCT * FROM claims))
UNION ALL
SELECT 'employees', (SELECT count(*) FROM employees), (SELECT count(*) FROM (SELECT DISTINCT * FROM employees)),
       (SELECT count(*) FROM employees) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employees))
