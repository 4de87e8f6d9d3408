WITH now AS (SELECT person_id, company_ein FROM ({{fct_employees}})),
stated AS (SELECT DISTINCT company_ein, person_id FROM employees)
SELECT company_ein, expected, (SELECT count(*) FROM employees e WHERE e.company_ein = t.company_ein) AS observed,
  (SELECT count(*) FROM employees e WHERE e.company_ein = t.company_ein) - (SELECT count(*) FROM stated s WHERE s.company_ein = t.company_ein) AS repeated_rows,
  (SELECT count(*) FROM stated s WHERE s.company_ein = t.company_ein AND (person_id, company_ein) NOT IN (
      SELECT (person_id, company_ein) FROM now WHERE company_ein IS NOT NULL)) AS moved_people,
  (SELECT count(*) FROM now n WHERE n.company_ein = t.company_ein AND (person_id, company_ein) NOT IN (
      SELECT (person_id, company_ein) FROM stated WHERE company_ein IS NOT NULL)) AS repaired_people,
  (SELECT count(*) FROM now n WHERE n.company_ein = t.company_ein) AS people
FROM headcount_targets t
