WITH eligible AS (FROM member WHERE is_requested AND active_mains > 0 AND active)
SELECT acct_id, acct_number, acct_type, if(is_main, 'CLOSE_MAIN', 'CLOSE_SUB') AS action_type,
    status AS prev_status, 'CLOSED' AS new_status,
    if(active_subs > 0, 'Main active, sub active', 'Main active, no sub') AS eligibility_reason,
    if(EXISTS (FROM eligible WHERE NOT is_main AND NOT is_sub), 'Validation failed: active rows remain', NULL)
        AS fail_reason,
    TIMESTAMP '2024-01-31' AS change_ts,
    NOT EXISTS (FROM eligible WHERE NOT is_main AND NOT is_sub) AS change_flag
FROM eligible WHERE is_main OR is_sub
