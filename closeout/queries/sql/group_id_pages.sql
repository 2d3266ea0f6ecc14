SELECT acct_number, acct_id >> 16 AS page,
    count(*) FILTER (is_main) AS main_count, main_count > 0 AS main_exists,
    string_agg(acct_id, ',' ORDER BY acct_id) FILTER (is_main) AS main_acct_ids,
    count(*) FILTER (is_main AND active) AS main_active_count,
    count(*) FILTER (is_main AND closed) AS main_closed_count,
    count(*) FILTER (is_sub) AS sub_count, sub_count > 0 AS sub_exists,
    string_agg(acct_id, ',' ORDER BY acct_id) FILTER (is_sub) AS sub_acct_ids,
    count(*) FILTER (is_sub AND active) AS sub_active_count,
    count(*) FILTER (is_sub AND closed) AS sub_closed_count
FROM acct GROUP BY acct_number, page
