WITH b AS (
    SELECT batch_id, count(*) AS row_count, count(DISTINCT claim_id) AS distinct_ids,
           count(*) FILTER (WHERE company_ein IS NULL) AS null_ein_rows, count(DISTINCT company_ein) AS companies
    FROM claims GROUP BY batch_id
),
seen AS (
    SELECT x.batch_id, count(*) AS seen_before
    FROM (SELECT DISTINCT batch_id, claim_id FROM claims) x
    WHERE EXISTS (SELECT 1 FROM claims y WHERE y.claim_id = x.claim_id AND y.batch_id < x.batch_id)
    GROUP BY x.batch_id
)
SELECT b.batch_id, b.row_count, b.distinct_ids, coalesce(seen.seen_before, 0) AS seen_before, b.null_ein_rows,
       b.companies, lag(b.row_count) OVER (ORDER BY b.batch_id) AS prev_row_count
FROM b LEFT JOIN seen USING (batch_id)
