SELECT acct_number, is_requested AS in_requests, true AS in_master,
    n AS total_rows, actives AS total_active, closeds AS total_closed
FROM grp
UNION ALL
SELECT acct_number, true, false, 0, 0, 0 FROM unknown_number
