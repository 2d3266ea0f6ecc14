WITH applied AS (SELECT DISTINCT acct_id, status, closed_dt FROM reviewed_changes WHERE close_applied)
SELECT acct_id, acct_number, acct_type, r.status, customer_name, open_dt, r.closed_dt, true AS merged
FROM accounts JOIN applied r USING (acct_id)
UNION ALL
SELECT acct_id, acct_number, acct_type, status, customer_name, open_dt, closed_dt, false
FROM accounts ANTI JOIN applied USING (acct_id)
