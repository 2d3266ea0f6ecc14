SELECT acct_id, acct_number, acct_type, if(is_main, 'CLOSE_MAIN', 'CLOSE_SUB') AS action_type,
    status AS prev_status, 'CLOSED' AS new_status, TIMESTAMP '2024-01-31' AS new_closed_dt
FROM member
WHERE is_requested AND active_mains = 1 AND NOT main_hold AND NOT (sub_hold AND active_subs > 0)
    AND active AND (is_main OR is_sub)
