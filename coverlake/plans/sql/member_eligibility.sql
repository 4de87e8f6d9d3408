SELECT p.person_id, p.company_ein, plan_type, carrier_name, greatest(p.start_date, s.start_date) AS eligible_from,
       least(coalesce(left_on, end_date), end_date) AS eligible_to
FROM ({{employment}}) p JOIN ({{plan_stitch}}) s ON s.company_ein = p.company_ein AND s.end_date >= p.start_date
WHERE left_on IS NULL OR left_on >= s.start_date
