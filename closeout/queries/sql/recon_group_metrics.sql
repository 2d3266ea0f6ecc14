SELECT acct_number, count(*) AS total_rows, count(*) FILTER (eligible) AS total_eligible,
    count(*) FILTER (active) AS total_active, count(*) FILTER (active AND eligible) AS total_active_eligible,
    count(*) FILTER (closed) AS total_closed, count(*) FILTER (closed AND eligible) AS total_closed_eligible
FROM (SELECT *, active_mains = 1 AND (is_main OR (is_sub AND active)) AS eligible FROM member)
GROUP BY acct_number
