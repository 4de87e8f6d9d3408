SELECT claim_id, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM claims c2 WHERE c2.claim_id = c.claim_id)) AS distinct_rows,
       count(DISTINCT amount) AS amounts, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM claims c GROUP BY claim_id HAVING count(*) > 1
