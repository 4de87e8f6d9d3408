WITH lines AS (SELECT DISTINCT source_file, source_line, person_id, email, company_ein, title FROM employees),
s AS (
    SELECT *, NULLIF(lower(trim(email)), '') AS e,
           CASE WHEN regexp_matches(trim(company_ein), '^[0-9]{2}-?[0-9]{7}$')
                THEN regexp_replace(trim(company_ein), '^([0-9]{2})-?([0-9]{7})$', '\1-\2') END AS ein
    FROM lines
)
SELECT source_file, source_line, person_id, e AS email,
       CASE WHEN contains(e, '@') THEN regexp_extract(e, '[^@]*$') END AS email_domain,
       ein AS company_ein,
       CASE WHEN company_ein IS NULL THEN false ELSE ein IS DISTINCT FROM company_ein END AS ein_was_reformatted,
       NULLIF(regexp_replace(trim(title), '\s+', ' ', 'g'), '') AS title
FROM s
