WITH o AS (
    SELECT *, lag(ROW(full_name, title, email, company_ein, start_date)) OVER w AS prev,
           ROW(full_name, title, email, company_ein, start_date) AS cur
    FROM employees WINDOW w AS (PARTITION BY person_id ORDER BY batch_id, source_file, source_line)
),
v AS (
    SELECT * FROM o WHERE prev IS NULL OR prev IS DISTINCT FROM cur
)
SELECT person_id,
       CAST(row_number() OVER w AS INTEGER) AS version, full_name, title, email, company_ein, start_date,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY person_id ORDER BY batch_id, source_file, source_line)
