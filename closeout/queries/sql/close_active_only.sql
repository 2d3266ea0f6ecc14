WITH judged AS (
    SELECT *,
        CASE WHEN active_mains <> 1 THEN 'NA' WHEN active_subs > 0 THEN 'CLOSE_SUB_AND_MAIN'
             ELSE 'CLOSE_MAIN' END AS action_type,
        CASE WHEN active_mains <> 1 THEN NULL
             WHEN sub_hold AND active_subs > 0 THEN 'Sub closure failed'
             WHEN main_hold THEN 'Main closure failed' ELSE action_type END AS status_details
    FROM member WHERE is_requested AND active
)
SELECT acct_id, acct_number, acct_type, status AS prev_status,
    CASE WHEN status_details = action_type THEN if(is_main OR is_sub, 'CLOSED', status) END AS new_status,
    if(active_mains = 1, 'ELIGIBLE_CLOSE', 'SKIP') AS eligibility, action_type,
    CASE WHEN status_details = action_type THEN 'SUCCESS' WHEN active_mains = 1 THEN 'FAIL' END AS status_flag,
    status_details
FROM judged
