SELECT source_file, source_line, batch_id, person_id, full_name, title, email, company_ein, start_date, notes FROM (
    SELECT *, row_number() OVER (
        PARTITION BY person_id, full_name, title, email, company_ein, start_date, notes
        ORDER BY batch_id, source_file, source_line) AS rn
    FROM employees
) WHERE rn = 1
