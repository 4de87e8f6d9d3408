WITH raw AS (
    SELECT person_id, NULLIF(full_name, '') AS full_name, NULLIF(title, '') AS title, NULLIF(email, '') AS email,
           NULLIF(company_ein, '') AS company_ein, NULLIF(start_date, '') AS raw_start, NULLIF(notes, '') AS notes,
           batch_id, source_file, source_line
    FROM employees
),
rows AS (
    SELECT row_number() OVER (ORDER BY batch_id, source_file, source_line) - 1 AS row_id, *,
           CASE WHEN regexp_matches(trim(raw_start), '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?$')
                THEN CAST(try_strptime(substr(trim(raw_start), 1, 10), '%Y-%m-%d') AS DATE) END AS start_date,
           CASE WHEN contains(email, '@') THEN split_part(email, '@', 2) END AS email_domain
    FROM raw
),
keys AS (
    SELECT DISTINCT coalesce(r.company_ein, l.company_ein) AS company_ein
    FROM rows r LEFT JOIN domain_lookup l ON l.domain = r.email_domain
),
ok AS (
    SELECT company_ein, arg_min(payload, attempt) AS payload, min(attempt) AS attempt
    FROM enrich_responses WHERE status = 200 AND attempt BETWEEN 1 AND 3 GROUP BY company_ein
)
SELECT keys.company_ein,
       json_extract_string(ok.payload, '$.industry') AS industry,
       json_extract_string(ok.payload, '$.revenue') AS revenue,
       json_extract_string(ok.payload, '$.headcount') AS headcount,
       CAST(coalesce(ok.attempt, 3) AS INTEGER) AS attempts_made
FROM keys LEFT JOIN ok USING (company_ein)
WHERE keys.company_ein IS NOT NULL
