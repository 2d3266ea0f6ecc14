SELECT *, 'KEPT' AS row_action FROM (FROM customer_accounts EXCEPT ALL FROM row_to_close)
UNION ALL
SELECT * REPLACE (TIMESTAMP '2024-01-31' AS close_date, 'CLOSED' AS status), 'CLOSED' FROM row_to_close
UNION ALL
SELECT *, 'INSERTED' FROM row_to_insert
