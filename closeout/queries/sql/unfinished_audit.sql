SELECT audit_id, run_id, run_dt, acct_id, acct_number, action_type, prev_status, new_status, status_details
FROM close_audit WHERE status_flag IS NULL AND run_dt >= TIMESTAMP '2024-01-30 23:55:00'
