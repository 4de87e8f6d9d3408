WITH lines AS (
    SELECT DISTINCT source_file, source_line, person_id, company_ein,
           CASE WHEN contains(email, '@') THEN split_part(email, '@', 2) END AS email_domain
    FROM employees
)
SELECT l.source_file, l.source_line, l.person_id, l.company_ein, l.email_domain, d.company_ein AS domain_ein
FROM lines l JOIN domain_lookup d ON d.domain = l.email_domain
WHERE l.company_ein IS NOT NULL AND l.company_ein <> '' AND l.company_ein <> d.company_ein
