SELECT acct_id, acct_number, audit_id, run_id, run_dt, new_status, new_closed_dt,
    count(*) OVER (PARTITION BY acct_id) AS released_changes
FROM logged_change SEMI JOIN succeeded_run USING (run_id)
QUALIFY row_number() OVER (PARTITION BY acct_id ORDER BY run_dt DESC, audit_id DESC) = 1
