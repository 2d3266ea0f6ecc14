WITH judged AS (
    SELECT *,
        CASE WHEN active_mains = 1 THEN 'ELIGIBLE_CLOSE'
             WHEN active_mains = 0 AND active_subs > 0 THEN 'DO_NOT_CLOSE' ELSE 'SKIP' END AS eligibility,
        CASE eligibility WHEN 'SKIP' THEN 'NA' WHEN 'DO_NOT_CLOSE' THEN 'INVESTIGATE'
             ELSE if(active_subs > 0, 'CLOSE_SUB_AND_MAIN', 'CLOSE_MAIN') END AS action_type,
        CASE WHEN active_mains = 1 AND sub_hold AND active_subs > 0 THEN 'Sub closure failed'
             WHEN active_mains = 1 AND main_hold THEN 'Main closure failed' END AS failure,
        active_mains = 1 AND failure IS NULL AS success
    FROM member WHERE is_requested
)
SELECT acct_id, acct_number, acct_type, status AS prev_status,
    CASE WHEN success AND active AND (is_main OR is_sub) THEN 'CLOSED' WHEN success THEN status END AS new_status,
    eligibility, action_type, if(success, 'SUCCESS', 'FAIL') AS status_flag,
    coalesce(failure, action_type) AS status_details
FROM judged
UNION ALL
SELECT NULL, acct_number, NULL, NULL, NULL, 'SKIP', 'NA', 'FAIL', 'Account not found in system'
FROM unknown_number
