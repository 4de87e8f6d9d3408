-- People with an employer and a hire date, and their last day.
WITH notices AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY loaded_at DESC, last_day DESC NULLS LAST) AS rn FROM terminations)
SELECT f.person_id, company_ein, industry, start_date, CASE WHEN last_day >= start_date THEN last_day END AS left_on
FROM ({{fct_employees}}) f LEFT JOIN notices n ON n.person_id = f.person_id AND rn = 1 WHERE company_ein IS NOT NULL AND start_date IS NOT NULL
