WITH acted AS (
    SELECT *,
        CASE WHEN active_mains = 1 AND is_main THEN 'CLOSE_MAIN'
             WHEN active_mains = 1 AND is_sub AND active THEN 'CLOSE_SUB'
             WHEN active_mains + active_subs = 0 THEN 'SKIP' ELSE 'INVESTIGATE' END AS action_type
    FROM member
), judged AS (
    SELECT *, bool_or((sub_hold AND action_type = 'CLOSE_SUB') OR (main_hold AND action_type = 'CLOSE_MAIN'))
        OVER (PARTITION BY acct_number) AS failed
    FROM acted
)
SELECT acct_id, acct_number, acct_type, status AS prev_status,
    if(active AND action_type LIKE 'CLOSE%' AND NOT failed, 'CLOSED', status) AS new_status,
    CASE WHEN active_mains > 1 THEN 'INVESTIGATE'
         WHEN active_mains = 1 THEN 'MAIN_ACTIVE_' ||
             CASE WHEN active_subs > 0 THEN 'SUB_ACTIVE' WHEN subs = 0 THEN 'NO_SUB' ELSE 'SUB_CLOSED' END
         WHEN active_subs > 0 THEN 'NO_MAIN_SUB_ACTIVE' ELSE 'MAIN_CLOSED_SUB_CLOSED' END AS eligibility_reason,
    action_type, if(failed, 'FAIL', 'SUCCESS') AS action_status
FROM judged
