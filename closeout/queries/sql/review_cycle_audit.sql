SELECT 'CLOSURE' AS step, acct_id, acct_number,
    CASE WHEN plan_status = 'FAIL' THEN 'INVESTIGATE' WHEN active_subs = 0 THEN 'CLOSE_MAIN'
         WHEN plan_action = 'CLOSE_MAIN_ONLY' THEN 'ROW_CLOSE_MAIN' ELSE 'CLOSE_SUB_AND_MAIN' END AS action_type,
    plan_status AS status_flag,
    status AS prev_status, if(closed_by_plan, status_between, NULL) AS new_status,
    closed_dt AS prev_closed_dt, if(closed_by_plan, closed_dt_between, NULL) AS new_closed_dt
FROM reviewed_row JOIN grp USING (acct_number)
WHERE closed_by_plan OR (plan_status = 'FAIL' AND active AND (is_main OR is_sub))
UNION ALL
SELECT 'MERGE', acct_id, acct_number, 'ROW_' || merge_action, 'SUCCESS',
    status_between, reviewed_status, closed_dt_between, reviewed_closed_dt
FROM reviewed_row WHERE merge_action IS NOT NULL
