-- Plan rows that cannot count as coverage, with the first reason that applies.
SELECT company_ein, plan_type, carrier_name, start_date, end_date, batch_id, loaded_at,
       CASE WHEN company_ein IS NULL OR plan_type IS NULL OR carrier_name IS NULL THEN 'missing key'
            WHEN start_date IS NULL THEN 'missing start'
            WHEN end_date IS NULL THEN 'open end'
            ELSE 'end before start' END AS reason
FROM plans
WHERE company_ein IS NULL OR plan_type IS NULL OR carrier_name IS NULL
   OR start_date IS NULL OR end_date IS NULL OR end_date < start_date
