-- Distinct deliveries, then the latest per claim.
SELECT claim_id, company_ein, service_date, amount, claim_type, batch_id, loaded_at, versions FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC, batch_id DESC, amount DESC NULLS LAST,
                                  company_ein DESC NULLS LAST, service_date DESC NULLS LAST, claim_type DESC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY claim_id) AS versions
        FROM (SELECT DISTINCT * FROM claims)
    ) WHERE rn = 1
