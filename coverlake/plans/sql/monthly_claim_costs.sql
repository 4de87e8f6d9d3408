WITH cur AS (SELECT claim_id, company_ein, service_date, amount, claim_type, batch_id, loaded_at, versions FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC, batch_id DESC, amount DESC NULLS LAST,
                                  company_ein DESC NULLS LAST, service_date DESC NULLS LAST, claim_type DESC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY claim_id) AS versions
        FROM (SELECT DISTINCT * FROM claims)
    ) WHERE rn = 1)
SELECT company_ein, claim_type, CAST(date_trunc('month', service_date) AS DATE) AS service_month,
       count(*) AS claim_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(*) FILTER (WHERE amount < 0) AS reversal_count
FROM cur WHERE company_ein IS NOT NULL AND service_date IS NOT NULL
GROUP BY ALL
