SELECT customer_number, c.acct AS old_acct, customer_number AS new_acct
FROM customer_records c
WHERE customer_number IN (SELECT acct_number FROM accounts) AND c.acct IS DISTINCT FROM customer_number
