WITH marked AS (
    SELECT *, count(acct_type) OVER (PARTITION BY acct_number, acct_type) > 1 AS duplicate
    FROM member WHERE is_requested
)
SELECT acct_id, acct_number, acct_type, customer_name, status AS prev_status,
    if(duplicate, 'Duplicate account', NULL) AS eligible_reason,
    NOT duplicate AND is_sub AND active AND mains > 0 AS eligible_sub_to_close,
    NOT duplicate AND is_main AND active AS eligible_main_to_close,
    CASE WHEN eligible_sub_to_close THEN 'SUB_CLOSE' WHEN eligible_main_to_close THEN 'MAIN_CLOSE' END AS action_type,
    if(action_type IS NULL, status, 'CLOSED') AS new_status,
    if(action_type IS NULL, closed_dt, TIMESTAMP '2024-01-31') AS new_closed_dt
FROM marked
