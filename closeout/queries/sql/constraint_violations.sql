WITH cell AS (
    SELECT acct_id,
        unnest(['acct_number', 'acct_type', 'status', 'customer_name', 'address']) AS column_name,
        unnest([acct_number, acct_type::VARCHAR, status, customer_name, address]) AS stored,
        unnest([true, true, true, false, false]) AS required,
        unnest([50, NULL, 20, 400, 2000]) AS max_length
    FROM accounts
)
SELECT acct_id, column_name, if(stored IS NULL, 'NULL_VALUE', 'TOO_LONG') AS violation, length(stored) AS measured
FROM cell WHERE (required AND stored IS NULL) OR length(stored) > max_length
UNION ALL
SELECT acct_id, 'acct_number', 'DUPLICATE_KEY', mains FROM member WHERE is_main AND mains > 1
