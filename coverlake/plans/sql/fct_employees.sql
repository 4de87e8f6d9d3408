WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY batch_id DESC, source_file DESC, source_line DESC) AS rn
    FROM employees
),
last AS (SELECT * FROM ranked WHERE rn = 1),
people AS (
    SELECT last.person_id, last.full_name, last.title, last.email, last.start_date,
           coalesce(NULLIF(last.company_ein, ''), d.company_ein) AS company_ein
    FROM last LEFT JOIN domain_lookup d
        ON d.domain = CASE WHEN contains(last.email, '@') THEN split_part(last.email, '@', 2) END
),
ok AS (
    SELECT company_ein, arg_min(payload, attempt) AS payload
    FROM enrich_responses WHERE status = 200 AND attempt BETWEEN 1 AND 3 GROUP BY company_ein
),
as_of AS (SELECT CAST(max(loaded_at) AT TIME ZONE 'UTC' AS DATE) AS d FROM employees),
typed AS (
    SELECT people.* REPLACE (
        CASE WHEN regexp_matches(trim(start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?$')
             THEN CAST(try_strptime(substr(trim(start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS start_date)
    FROM people
)
SELECT typed.person_id, typed.full_name, typed.title, typed.email, typed.company_ein, typed.start_date,
       CAST((SELECT d FROM as_of) - typed.start_date AS INTEGER) AS tenure_days,
       json_extract_string(ok.payload, '$.industry') AS industry,
       json_extract_string(ok.payload, '$.revenue') AS revenue,
       json_extract_string(ok.payload, '$.headcount') AS headcount
FROM typed LEFT JOIN ok ON ok.company_ein = typed.company_ein
