SELECT batch_id, count(acct_number) AS requested_numbers, count(n) AS matched_groups,
    count(*) FILTER (active_mains > 0) AS eligible_groups,
    count(*) FILTER (active_mains > 0 AND actives > active_mains + active_subs) AS blocking_groups,
    CASE 0 WHEN requested_numbers THEN 'STAGE_EMPTY' WHEN matched_groups THEN 'NO_MATCH'
         WHEN eligible_groups THEN 'NOT_ELIGIBLE' WHEN blocking_groups THEN 'COMMIT'
         ELSE 'CANCELLED' END AS verdict,
    if(verdict = 'COMMIT', sum(actives) FILTER (active_mains > 0), 0)::BIGINT AS rows_to_close
FROM (SELECT DISTINCT batch_id, acct_number FROM close_requests) LEFT JOIN grp USING (acct_number)
GROUP BY batch_id
