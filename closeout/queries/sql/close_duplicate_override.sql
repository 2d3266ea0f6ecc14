WITH judged AS (
    SELECT *,
        CASE WHEN greatest(active_mains, active_subs) > 1
                 THEN ['CLOSE_WITH_DUPLICATES', 'Duplicate active rows, override enabled']
             WHEN active_mains > 0 AND active_subs > 0 THEN ['CLOSE_SUB_AND_MAIN', 'Main active, sub active']
             WHEN active_mains > 0 THEN ['CLOSE_MAIN', 'Main active, no sub']
             WHEN active_subs > 0 THEN ['DO_NOT_CLOSE', 'Main closed, sub active']
             ELSE ['SKIP', 'No main or sub is active'] END AS decision
    FROM member WHERE is_requested AND (is_main OR is_sub)
)
SELECT acct_id, acct_number, acct_type, decision[1] AS action_type, active_mains > 0 AS eligible_close,
    decision[2] AS eligibility_reason, status AS prev_status,
    if(eligible_close AND active, 'CLOSED', status) AS new_status
FROM judged
