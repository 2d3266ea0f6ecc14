SELECT acct_id, acct_number, status, customer_name, address, open_dt, closed_dt
FROM accounts s
WHERE acct_type = 2 AND NOT EXISTS (FROM accounts m WHERE m.acct_type = 1 AND m.acct_number = s.acct_number)
