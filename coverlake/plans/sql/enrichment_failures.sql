SELECT company_ein, count(*) FILTER (WHERE attempt BETWEEN 1 AND 3) AS attempts, arg_max(status, attempt) AS last_status,
       list_sort(list(DISTINCT status)) AS statuses
FROM enrich_responses
GROUP BY company_ein HAVING count(*) FILTER (WHERE status = 200 AND attempt BETWEEN 1 AND 3) = 0
