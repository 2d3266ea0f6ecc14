SELECT row_number() OVER (ORDER BY run_dt DESC, audit_id DESC) AS report_position, audit_id, run_id, run_dt,
    acct_id, acct_number, action_type, prev_status, new_status, status_flag, status_details
FROM close_audit WHERE run_dt >= TIMESTAMP '2024-01-30 23:55:00'
