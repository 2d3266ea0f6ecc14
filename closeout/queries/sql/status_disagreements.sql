WITH a AS (
    SELECT acct_number, min(if(closed, 'CLOSED', 'ACTIVE')) AS accounts_status
    FROM acct WHERE upper(rtrim(status, ' ')) IN ('ACTIVE', 'OPEN', 'CLOSED') GROUP BY ALL
), b AS (
    SELECT account_number AS acct_number,
        min(if(close_date IS NULL, 'ACTIVE', 'CLOSED')) AS customer_accounts_status
    FROM customer_accounts GROUP BY ALL
), c AS (
    SELECT customer_number AS acct_number, min(if(status = 1, 'ACTIVE', 'CLOSED')) AS customer_records_status
    FROM customer_records WHERE status IN (1, 2) GROUP BY ALL
)
FROM a FULL JOIN b USING (acct_number) FULL JOIN c USING (acct_number)
WHERE list_unique([accounts_status, customer_accounts_status, customer_records_status]) > 1
