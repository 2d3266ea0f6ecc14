WITH typed AS (
    SELECT *, count(*) OVER (PARTITION BY acct_number, acct_type) > 1 AS duplicate
    FROM member WHERE acct_type IS NOT NULL
), acted AS (
    SELECT *,
        CASE WHEN duplicate THEN 'DUPLICATE' WHEN active AND is_sub THEN 'CLOSE_SUB'
             WHEN active AND is_main THEN 'CLOSE_MAIN' ELSE 'NO_ACTION' END AS action_code
    FROM typed t
    WHERE duplicate
        OR EXISTS (FROM close_requests r WHERE r.acct_number = t.acct_number AND r.acct_type = t.acct_type)
), judged AS (
    SELECT *,
        CASE WHEN duplicate THEN ['DUPLICATE', 'Quarantined: number and type are not unique']
             WHEN action_code = 'NO_ACTION' THEN ['SKIPPED', 'Not an active main or sub']
             WHEN sub_hold AND acct_number IN (SELECT acct_number FROM acted WHERE action_code = 'CLOSE_SUB')
                 THEN ['FAIL', 'Sub closure failed']
             WHEN main_hold THEN ['FAIL', 'Main closure failed'] ELSE ['SUCCESS', 'Closed'] END AS outcome
    FROM acted
)
SELECT acct_id, acct_number, acct_type, action_code, outcome[1] AS result, outcome[2] AS details FROM judged
