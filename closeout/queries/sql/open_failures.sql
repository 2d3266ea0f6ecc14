SELECT 'ROW' AS attempt_scope, acct_number, acct_id,
    TIMESTAMP '2024-01-31' AS last_failed_dt, 1::BIGINT AS failed_attempts
FROM staged_row WHERE refused
UNION ALL
SELECT 'GROUP', acct_number, NULL, last_failed_dt, failed_attempts FROM still_failed_group
