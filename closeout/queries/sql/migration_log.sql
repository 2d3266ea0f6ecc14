WITH m AS (
    SELECT *, legacy_active_count = to_insert_count AS equal,
        format('{} active legacy rows, {} new rows', legacy_active_count, to_insert_count) AS counts
    FROM counted_mapping
), typed AS (SELECT *, upper(rtrim(account_type, ' ')) = 'MAIN' AS is_main FROM customer_accounts)
SELECT legacy_acct, new_acct, 'LEGACY_NOT_FOUND' AS event_code, 'INFO' AS event_type,
    'Skipped: the master has no row with the legacy number' AS message
FROM account_map WHERE NOT EXISTS (FROM customer_accounts WHERE account_number = legacy_acct)
UNION ALL
SELECT legacy_acct, new_acct, 'MAIN_CLOSED_SUB_OPEN', 'WARN',
    'A main is closed while a sub is open; review this account'
FROM m
WHERE needs_creation
    AND legacy_acct IN (SELECT account_number FROM typed WHERE is_main AND close_date IS NOT NULL)
    AND legacy_acct IN (SELECT account_number FROM typed WHERE NOT is_main AND close_date IS NULL)
UNION ALL
SELECT legacy_acct, new_acct, 'NOTHING_ACTIVE', 'INFO', 'The legacy number has no active row to carry over'
FROM m WHERE needs_creation AND legacy_active_count = 0
UNION ALL
SELECT legacy_acct, new_acct, 'COUNTS_VERIFIED', 'INFO', 'Counts agree: ' || counts FROM m WHERE equal
UNION ALL
SELECT legacy_acct, new_acct, 'COUNT_MISMATCH', 'WARN', 'Counts differ: ' || counts FROM m WHERE NOT equal
UNION ALL
SELECT legacy_acct, new_acct, 'MISMATCH_AFTER_COMMIT', 'WARN', 'Committed with ' || counts FROM m WHERE NOT equal
