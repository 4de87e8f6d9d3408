-- One run per roster batch; the mark in force is the running maximum of earlier batches' dates.
WITH raw AS (
    SELECT person_id, NULLIF(full_name, '') AS full_name, NULLIF(title, '') AS title, NULLIF(email, '') AS email,
           NULLIF(company_ein, '') AS company_ein, NULLIF(start_date, '') AS raw_start, NULLIF(notes, '') AS notes,
           batch_id, source_file, source_line
    FROM employees
),
rows AS (
    SELECT row_number() OVER (PARTITION BY batch_id ORDER BY source_file, source_line) - 1 AS row_id, *,
           CASE WHEN regexp_matches(trim(raw_start), '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?$')
                THEN CAST(try_strptime(substr(trim(raw_start), 1, 10), '%Y-%m-%d') AS DATE) END AS start_date,
           CASE WHEN contains(email, '@') THEN split_part(email, '@', 2) END AS email_domain
    FROM raw
),
bmax AS (SELECT batch_id, max(start_date) AS m FROM rows GROUP BY batch_id),
marks AS (
    SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM bmax
),
entry AS (
    SELECT rows.*, marks.mark, coalesce(marks.mark IS NULL OR rows.start_date > marks.mark, false) AS enters
    FROM rows JOIN marks USING (batch_id)
),
repaired AS (
    SELECT r.* REPLACE (coalesce(r.company_ein, l.company_ein) AS company_ein)
    FROM entry r LEFT JOIN domain_lookup l ON l.domain = r.email_domain
    WHERE r.enters
),
ff AS (
    SELECT *, CASE WHEN full_name IS NOT NULL THEN last_value(title IGNORE NULLS) OVER (
                PARTITION BY batch_id, full_name ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS earlier
    FROM repaired
),
bf AS (
    SELECT *, first_value(coalesce(title, earlier) IGNORE NULLS) OVER (
                PARTITION BY batch_id ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later
    FROM ff
),
ok AS (
    SELECT company_ein, arg_min(payload, attempt) AS payload
    FROM enrich_responses WHERE status = 200 GROUP BY company_ein
),
runs AS (
    SELECT bf.batch_id, bf.source_file, bf.source_line,
           bf.row_id, bf.person_id, bf.full_name, coalesce(bf.title, bf.earlier, bf.later) AS title, bf.email,
           bf.company_ein, bf.start_date, bf.notes,
           json_extract_string(ok.payload, '$.industry') AS industry,
           json_extract_string(ok.payload, '$.revenue') AS revenue,
           json_extract_string(ok.payload, '$.headcount') AS headcount
    FROM bf LEFT JOIN ok ON ok.company_ein = bf.company_ein
)
SELECT DISTINCT row_id, person_id, full_name, title, email, company_ein, start_date, notes, industry, revenue, headcount FROM runs
