SELECT acct_id, acct_number, acct_type, status AS prev_status,
    if(group_error IS NULL, 'CLOSED', status) AS new_status,
    CASE group_error WHEN 'E1' THEN 'Main closed but sub accounts still open'
         WHEN 'E2' THEN 'Cannot close main until all sub accounts are closed' ELSE 'Closed' END AS action_taken,
    TIMESTAMP '2024-01-31' AS log_date
FROM member LEFT JOIN (FROM inconsistent WHERE group_error IN ('E1', 'E2')) USING (acct_number)
WHERE is_requested AND if(group_error IS NULL, active, is_lead)
