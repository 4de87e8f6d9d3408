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
f AS (
    SELECT batch_id,
           CASE WHEN email IS NULL OR NOT regexp_matches(email, '^[^@]+@[^@]+\.[^@]+') THEN 1 ELSE 0 END AS bad_email,
           CASE WHEN start_date IS NULL THEN 1 ELSE 0 END AS bad_date
    FROM rows
)
SELECT batch_id, 'email' AS field, count(*) AS row_count, CAST(sum(bad_email) AS BIGINT) AS failed,
       sum(bad_email) / count(*) AS fail_rate FROM f GROUP BY batch_id
UNION ALL
SELECT batch_id, 'start_date', count(*), CAST(sum(bad_date) AS BIGINT), sum(bad_date) / count(*) FROM f GROUP BY batch_id
