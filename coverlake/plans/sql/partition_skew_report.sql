WITH g AS (SELECT company_ein, count(*) AS row_count FROM claims GROUP BY company_ein),
s AS (SELECT *, CAST(row_count AS DOUBLE) / (SELECT count(*) FROM claims) AS share FROM g)
SELECT company_ein, row_count, share, CAST(rank() OVER (ORDER BY row_count DESC) AS INTEGER) AS rank
FROM s WHERE share >= 0.01
