WITH logged AS (
    SELECT acct_number, acct_id, acct_type, status AS prev_status, 'CLOSED' AS new_status, 'CLOSED' AS outcome
    FROM member WHERE is_requested AND is_sub AND active
    UNION ALL
    SELECT acct_number, acct_id, acct_type, status, 'CLOSED', if(active, 'CLOSED', 'ALREADY_CLOSED')
    FROM member WHERE is_requested AND is_main AND (active OR closed)
    QUALIFY row_number() OVER (PARTITION BY acct_number ORDER BY active DESC, acct_id) = 1
    UNION ALL
    SELECT acct_number, NULL, NULL, NULL, NULL, 'NOT_FOUND' FROM unknown_number
)
SELECT '1:' || acct_number AS group_id, *,
    CASE outcome WHEN 'NOT_FOUND' THEN 'The master has no row with this number'
         WHEN 'ALREADY_CLOSED' THEN 'The main was closed before this run' ELSE 'Closed' END AS action_taken
FROM logged
