SELECT audit_id, run_id, acct_number, eligibility_reason, 90001 AS error_num,
    count(*) OVER (PARTITION BY run_id) AS run_violations
FROM close_audit
WHERE eligibility_reason IS NULL OR upper(rtrim(eligibility_reason, ' ')) NOT IN (
    'MAIN_ACTIVE_NO_SUB', 'MAIN_ACTIVE_SUB_CLOSED', 'MAIN_ACTIVE_SUB_ACTIVE', 'MAIN_CLOSED_SUB_ACTIVE',
    'NO_MAIN_SUB_ACTIVE', 'MAIN_CLOSED_SUB_CLOSED', 'NOT_FOUND_IN_SYSTEM', 'NOT_IN_STAGE', 'NO_ACCOUNTS_FOUND'
) -- the nine reason codes
