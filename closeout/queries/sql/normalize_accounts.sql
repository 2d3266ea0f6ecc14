SELECT 'accounts' AS source_table, acct_id, acct_number, acct_type,
    CASE WHEN active OR upper(rtrim(status, ' ')) = 'OPEN' THEN 'ACTIVE' WHEN closed THEN 'CLOSED'
         ELSE status END AS status,
    customer_name, address, open_dt, closed_dt
FROM acct
UNION ALL
SELECT 'customer_accounts', NULL, account_number,
    CASE WHEN upper(rtrim(account_type, ' ')) = 'MAIN' THEN 1 WHEN account_type IS NOT NULL THEN 2 END,
    if(close_date IS NULL, 'ACTIVE', 'CLOSED'), customer_name, address, open_date, close_date
FROM customer_accounts
UNION ALL
SELECT 'customer_records', NULL, customer_number, 1,
    CASE status WHEN 1 THEN 'ACTIVE' WHEN 2 THEN 'CLOSED' ELSE status::VARCHAR END,
    NULL, NULL, open_date::TIMESTAMP, close_date::TIMESTAMP
FROM customer_records
