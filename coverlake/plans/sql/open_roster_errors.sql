WITH r AS (
    SELECT DISTINCT person_id, batch_id, source_file, source_line, loaded_at, unnest([
        {'field': 'email', 'error_reason': 'Invalid email', 'value': email, 'bad': NOT coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]+'), false)},
        {'field': 'start_date', 'error_reason': 'Invalid date', 'value': start_date, 'bad': CASE WHEN regexp_matches(trim(start_date),
            '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN try_strptime(substr(trim(start_date), 1, 10), '%Y-%m-%d') END IS NULL}
    ], recursive := true) FROM employees
),
later AS (
    SELECT *, count(*) FILTER (WHERE NOT bad) OVER w AS right_from_here, row_number() OVER w AS from_last
    FROM r WINDOW w AS (PARTITION BY person_id, field ORDER BY batch_id DESC, source_file DESC, source_line DESC)
)
SELECT any_value(f.company_ein) AS company_ein, l.person_id, field, error_reason, max(value) FILTER (WHERE from_last = 1) AS value,
       arg_max(loaded_at, from_last) AS open_since, count(*) AS deliveries
FROM later l JOIN ({{fct_employees}}) f ON f.person_id = l.person_id WHERE right_from_here = 0 GROUP BY l.person_id, field, error_reason
