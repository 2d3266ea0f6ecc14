SELECT acct_id, acct_number, acct_type,
    if(merge_action IS NULL, status_between, reviewed_status) AS status,
    if(merge_action IS NULL, closed_dt_between, reviewed_closed_dt) AS closed_dt,
    plan_action, plan_status, closed_by_plan, merge_action
FROM reviewed_row
