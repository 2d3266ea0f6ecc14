WITH pair AS (FROM account_map WHERE legacy_acct IS NOT NULL AND new_acct IS NOT NULL),
opened AS (
    SELECT new_acct FROM pair JOIN customer_accounts ON account_number = legacy_acct
    EXCEPT SELECT account_number FROM customer_accounts
), backfilled AS (
    SELECT new_acct FROM migrated_feed WHERE new_acct IS NOT NULL
    EXCEPT SELECT account_number FROM customer_accounts
    EXCEPT FROM opened
), old_row AS (
    SELECT *, close_date IS NULL AND account_number IN (SELECT legacy_acct FROM pair) AS closes
    FROM customer_accounts
)
SELECT account_number, open_date, if(closes, TIMESTAMP '2024-01-31', close_date) AS close_date,
    if(closes, 'CLOSED', 'KEPT') AS row_action
FROM old_row
UNION ALL SELECT new_acct, TIMESTAMP '2024-01-31', NULL, 'OPENED' FROM opened
UNION ALL SELECT new_acct, TIMESTAMP '2024-01-31', NULL, 'BACKFILLED' FROM backfilled
