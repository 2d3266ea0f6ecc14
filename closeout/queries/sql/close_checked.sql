WITH consistent AS (FROM member ANTI JOIN inconsistent USING (acct_number) WHERE is_requested),
logged AS (
    SELECT acct_number, acct_id, acct_type, status AS prev_status, NULL AS new_status, group_error AS outcome
    FROM member JOIN inconsistent USING (acct_number) WHERE is_requested
    UNION ALL
    SELECT acct_number, acct_id, acct_type, status, 'CLOSED', 'CLOSED' FROM consistent WHERE is_sub AND active
    UNION ALL
    SELECT acct_number, acct_id, acct_type, status, 'CLOSED', if(active, 'CLOSED', 'ALREADY_CLOSED')
    FROM consistent WHERE is_main AND (active OR closed)
    QUALIFY row_number() OVER (PARTITION BY acct_number ORDER BY active DESC, acct_id) = 1
    UNION ALL
    SELECT acct_number, NULL, NULL, NULL, NULL, 'NOT_FOUND' FROM unknown_number
)
SELECT '1:' || acct_number AS group_id, *,
    CASE outcome WHEN 'E1' THEN 'Main closed but sub accounts still open'
         WHEN 'E2' THEN 'Cannot close main until all sub accounts are closed'
         WHEN 'E3' THEN 'The group has an active sub and no main'
         WHEN 'E4' THEN 'The group has only inactive subs and no main'
         WHEN 'NOT_FOUND' THEN 'The master has no row with this number'
         WHEN 'ALREADY_CLOSED' THEN 'The main was closed before this run' ELSE 'Closed' END AS action_taken
FROM logged
