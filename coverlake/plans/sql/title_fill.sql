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
    SELECT row_id, full_name, title,
           CASE WHEN full_name IS NOT NULL THEN last_value(title IGNORE NULLS) OVER (
               PARTITION BY full_name ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS earlier,
           CASE WHEN full_name IS NOT NULL THEN first_value(title IGNORE NULLS) OVER (
               PARTITION BY full_name ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) END AS later
    FROM rows
)
SELECT row_id, full_name, coalesce(title, earlier, later) AS title,
       CASE WHEN title IS NOT NULL THEN 'given' WHEN earlier IS NOT NULL THEN 'earlier'
            WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS title_source
FROM f
