WITH judged AS (
    SELECT *,
        CASE WHEN NOT is_requested THEN 'NOT_IN_STAGE'
             WHEN active_mains > 1 THEN 'NO_ACCOUNTS_FOUND'
             WHEN active_mains = 1 THEN 'MAIN_ACTIVE_' ||
                 CASE WHEN active_subs > 0 THEN 'SUB_ACTIVE' WHEN subs = 0 THEN 'NO_SUB' ELSE 'SUB_CLOSED' END
             WHEN active_subs > 0 THEN if(mains = 0, 'NO_MAIN_SUB_ACTIVE', 'MAIN_CLOSED_SUB_ACTIVE')
             ELSE 'MAIN_CLOSED_SUB_CLOSED' END AS reason,
        starts_with(reason, 'MAIN_ACTIVE') AS eligible
    FROM member
)
SELECT acct_number, acct_id, acct_type, status AS prev_status, if(eligible, 'CLOSED', NULL) AS new_status,
    n AS total_per_acct, actives AS total_active, closeds AS total_closed,
    CASE WHEN eligible THEN 'ELIGIBLE_CLOSE' WHEN ends_with(reason, 'SUB_ACTIVE') THEN 'DO_NOT_CLOSE'
         ELSE 'SKIP' END AS eligibility,
    reason AS eligibility_reason, if(eligible, actives, NULL) AS expected_to_close,
    if(eligible, actives, NULL) AS actual_closed, if(eligible, 'SUCCESS', 'FAIL') AS status_flag
FROM judged
UNION ALL
SELECT acct_number, NULL, NULL, NULL, NULL, 0, 0, 0, 'SKIP', 'NOT_FOUND_IN_SYSTEM', NULL, NULL, 'FAIL'
FROM unknown_number
