SELECT acct_id, acct_number, acct_type, status, n AS group_rows,
    count(acct_type) OVER (PARTITION BY acct_number, acct_type) > 1 AS by_type,
    active_mains > 1 OR active_subs > 1 AS by_active
FROM member WHERE n > 1
