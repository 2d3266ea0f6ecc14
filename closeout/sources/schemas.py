"""Declared schemas of the input tables. Timestamps are timezone-naive and interpreted as UTC."""

SCHEMAS = {
    "accounts": (
        "acct_id bigint, acct_number string, acct_type int, status string, customer_name string,"
        " address string, open_dt timestamp_ntz, closed_dt timestamp_ntz,"
        " modify_dt timestamp_ntz, modify_user string"
    ),
    "close_requests": (
        "acct_number string, acct_type int, status string, batch_id bigint,"
        " requested_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "inbound_lines": "file_name string, line_no bigint, feed string, line_text string",
    "account_holds": "acct_number string, fail_on string",
    "close_progress": (
        "acct_number string, process_status string, process_details string,"
        " prep_dt timestamp_ntz, process_dt timestamp_ntz"
    ),
    "reviewed_changes": (
        "acct_id bigint, acct_number string, action_code string, status string,"
        " closed_dt timestamp_ntz, close_applied boolean"
    ),
    "close_audit": (
        "audit_id bigint, run_id bigint, run_dt timestamp_ntz, acct_id bigint,"
        " acct_number string, acct_type int, eligibility_reason string, action_type string,"
        " prev_status string, new_status string, prev_closed_dt timestamp_ntz,"
        " new_closed_dt timestamp_ntz, status_flag string, status_details string"
    ),
    "run_events": (
        "run_id bigint, event_dt timestamp_ntz, status string, run_user string, comments string"
    ),
    "customer_accounts": (
        "account_number string, account_type string, customer_name string, address string,"
        " open_date timestamp_ntz, close_date timestamp_ntz, status string"
    ),
    "account_map": "legacy_acct string, new_acct string",
    "migrated_feed": "new_acct string",
    "customer_records": (
        "customer_number string, acct string, status int, open_date date, create_date date,"
        " close_date date, create_user_id string, modify_date date, modify_user_id string"
    ),
}

# Tables that jobs rewrite in full.
MASTER_TABLES = ("accounts", "customer_accounts", "customer_records")
