SELECT acct_id, acct_number, acct_type, status AS prev_status, 'CLOSED' AS new_status,
    closed_dt AS prev_closed_dt, TIMESTAMP '2024-01-31' AS new_closed_dt,
    if(is_main, 'MAIN_CLOSE', 'SUB_CLOSE') AS action_type
FROM member WHERE is_requested AND n = 1 AND active AND (is_main OR is_sub)
