WITH judged AS (
    SELECT *, n IS NOT NULL AND (override_mode OR group_error IS NULL) AS ok
    FROM (VALUES (false), (true)) modes(override_mode)
    LEFT JOIN requested ON true LEFT JOIN grp USING (acct_number) LEFT JOIN inconsistent USING (acct_number)
)
SELECT override_mode, count(acct_number) AS groups_attempted, count(*) FILTER (ok) AS groups_succeeded,
    groups_attempted - groups_succeeded AS groups_failed,
    coalesce(sum(active_mains + active_subs) FILTER (ok), 0)::BIGINT AS total_rows_closed,
    count(*) FILTER (ok AND closed_mains > 0 AND active_mains = 0) AS total_already_closed,
    (count(acct_number) FILTER (n IS NULL) + coalesce(sum(if(ok, active_subs, n)), 0)
        + count(*) FILTER (ok AND active_mains + closed_mains > 0))::BIGINT AS total_log_rows,
    TIMESTAMP '2024-01-31' AS run_date, 'batch' AS executing_user
FROM judged GROUP BY override_mode
