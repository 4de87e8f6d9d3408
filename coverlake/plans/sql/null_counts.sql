-- One statement per column of the main feeds.
SELECT 'plans' AS table_name, 'company_ein' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE company_ein IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(company_ein, '^\s*$')) AS BIGINT) AS empty_count FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'plan_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE plan_type IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(plan_type, '^\s*$')) AS BIGINT) AS empty_count FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'carrier_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE carrier_name IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(carrier_name, '^\s*$')) AS BIGINT) AS empty_count FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'start_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE start_date IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'end_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE end_date IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'batch_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE batch_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM plans
UNION ALL
SELECT 'plans' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE loaded_at IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM plans
UNION ALL
SELECT 'claims' AS table_name, 'claim_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE claim_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'company_ein' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE company_ein IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(company_ein, '^\s*$')) AS BIGINT) AS empty_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'service_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE service_date IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE amount IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'claim_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE claim_type IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(claim_type, '^\s*$')) AS BIGINT) AS empty_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'batch_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE batch_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE loaded_at IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM claims
UNION ALL
SELECT 'employees' AS table_name, 'person_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE person_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'full_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE full_name IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(full_name, '^\s*$')) AS BIGINT) AS empty_count FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'title' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE title IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(title, '^\s*$')) AS BIGINT) AS empty_count FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE email IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(email, '^\s*$')) AS BIGINT) AS empty_count FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'company_ein' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE company_ein IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(company_ein, '^\s*$')) AS BIGINT) AS empty_count FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'start_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE start_date IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(start_date, '^\s*$')) AS BIGINT) AS empty_count FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'notes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE notes IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(notes, '^\s*$')) AS BIGINT) AS empty_count FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'batch_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE batch_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE source_file IS NULL) AS null_count, CAST(count(*) FILTER (WHERE regexp_matches(source_file, '^\s*$')) AS BIGINT) AS empty_count FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'source_line' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE source_line IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE loaded_at IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count FROM employees
