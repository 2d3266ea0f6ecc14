SELECT failed_group.*,
    CASE WHEN n IS NULL THEN 'NOT_FOUND' WHEN active_mains <> 1 THEN 'NOT_ELIGIBLE'
         WHEN main_hold OR (sub_hold AND active_subs > 0) THEN 'FAIL' ELSE 'SUCCESS' END AS outcome,
    if(outcome = 'SUCCESS', 1 + active_subs, 0) AS rows_closed
FROM failed_group LEFT JOIN grp USING (acct_number)
