SELECT acct_id, acct_number, acct_type, if(is_sub, 1, 2) AS phase, status AS prev_status, 'CLOSED' AS new_status,
    closed_dt AS prev_closed_dt, TIMESTAMP '2024-01-31' AS new_closed_dt
FROM member
WHERE is_requested AND active_mains = 1 AND NOT main_hold AND NOT (sub_hold AND active_subs > 0)
    AND active AND (is_main OR is_sub)
