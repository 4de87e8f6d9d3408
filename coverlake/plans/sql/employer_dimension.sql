WITH keys AS (
    SELECT company_ein FROM domain_lookup UNION SELECT company_ein FROM headcount_targets
    UNION SELECT company_ein FROM enrich_responses
),
doms AS (SELECT company_ein, list_sort(list(domain)) AS domains FROM domain_lookup GROUP BY company_ein),
ok AS (
    SELECT company_ein, arg_min(payload, attempt) AS payload
    FROM enrich_responses WHERE status = 200 GROUP BY company_ein
)
SELECT keys.company_ein, coalesce(doms.domains, []::VARCHAR[]) AS domains, t.expected,
       json_extract_string(ok.payload, '$.industry') AS industry,
       json_extract_string(ok.payload, '$.revenue') AS revenue,
       json_extract_string(ok.payload, '$.headcount') AS headcount
FROM keys LEFT JOIN doms USING (company_ein) LEFT JOIN headcount_targets t USING (company_ein)
LEFT JOIN ok USING (company_ein)
WHERE keys.company_ein IS NOT NULL
