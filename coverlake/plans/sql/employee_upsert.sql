SELECT person_id, full_name, title, email, company_ein, start_date, notes, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY batch_id DESC, source_file DESC, source_line DESC) AS rn
    FROM employees
) WHERE rn = 1
