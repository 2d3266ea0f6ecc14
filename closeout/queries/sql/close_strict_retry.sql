WITH aside AS (
    SELECT acct_number FROM member
    WHERE is_requested AND ((is_sub AND (active OR mains = 0)) OR NOT (active OR closed))
), acted AS (
    SELECT *,
        CASE WHEN acct_number IN (FROM aside) THEN 'SET_ASIDE'
             WHEN active AND acct_number IN (FROM requested) THEN 'CLOSED' ELSE 'KEPT' END AS row_action
    FROM acct
)
SELECT acct_id, acct_number, acct_type, status, closed_dt, modify_dt, modify_user, row_action
FROM acted WHERE row_action <> 'CLOSED'
UNION ALL
SELECT acct_id, acct_number, acct_type, 'CLOSED', TIMESTAMP '2024-01-31', TIMESTAMP '2024-01-31', 'batch', row_action
FROM acted WHERE row_action = 'CLOSED'
