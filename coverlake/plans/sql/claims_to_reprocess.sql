WITH c AS (SELECT * FROM ({{current_claims}}) WHERE company_ein IS NOT NULL AND claim_type IS NOT NULL AND service_date IS NOT NULL),
m AS (
    SELECT c.*, p.carrier_name, p.loaded_at AS covered, row_number() OVER (PARTITION BY claim_id ORDER BY p.start_date DESC, p.carrier_name) AS rn
    FROM c JOIN plans p ON p.company_ein = c.company_ein AND p.plan_type = c.claim_type AND c.service_date BETWEEN p.start_date AND p.end_date
    WHERE p.carrier_name IS NOT NULL
)
SELECT claim_id, company_ein, claim_type, service_date, amount, loaded_at, min(covered) AS covered_at, arg_min(carrier_name, rn) AS carrier_name
FROM m GROUP BY ALL HAVING min(covered) > loaded_at
