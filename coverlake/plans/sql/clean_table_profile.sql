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
repaired AS (
    SELECT r.* REPLACE (coalesce(r.company_ein, l.company_ein) AS company_ein)
    FROM rows r LEFT JOIN domain_lookup l ON l.domain = r.email_domain
),
ff AS (
    SELECT *, CASE WHEN full_name IS NOT NULL THEN last_value(title IGNORE NULLS) OVER (
                PARTITION BY full_name ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS earlier
    FROM repaired
),
bf AS (
    SELECT *, first_value(coalesce(title, earlier) IGNORE NULLS) OVER (
                ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later
    FROM ff
),
ok AS (
    SELECT company_ein, arg_min(payload, attempt) AS payload
    FROM enrich_responses WHERE status = 200 GROUP BY company_ein
),
clean AS (
    SELECT bf.row_id, bf.person_id, bf.full_name, coalesce(bf.title, bf.earlier, bf.later) AS title, bf.email,
           bf.company_ein, bf.start_date, bf.notes,
           json_extract_string(ok.payload, '$.industry') AS industry,
           json_extract_string(ok.payload, '$.revenue') AS revenue,
           json_extract_string(ok.payload, '$.headcount') AS headcount
    FROM bf LEFT JOIN ok ON ok.company_ein = bf.company_ein
)
SELECT column_name, data_type, CAST(non_null AS BIGINT) AS non_null, (SELECT count(*) FROM clean) AS row_count FROM (
    SELECT 'row_id' AS column_name, 'bigint' AS data_type, count(row_id) AS non_null FROM clean
    UNION ALL SELECT 'person_id', 'bigint', count(person_id) FROM clean
    UNION ALL SELECT 'full_name', 'string', count(full_name) FROM clean
    UNION ALL SELECT 'title', 'string', count(title) FROM clean
    UNION ALL SELECT 'email', 'string', count(email) FROM clean
    UNION ALL SELECT 'company_ein', 'string', count(company_ein) FROM clean
    UNION ALL SELECT 'start_date', 'date', count(start_date) FROM clean
    UNION ALL SELECT 'notes', 'string', count(notes) FROM clean
    UNION ALL SELECT 'industry', 'string', count(industry) FROM clean
    UNION ALL SELECT 'revenue', 'string', count(revenue) FROM clean
    UNION ALL SELECT 'headcount', 'string', count(headcount) FROM clean
)
