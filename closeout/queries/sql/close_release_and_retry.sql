WITH traced AS (
    SELECT a.*, coalesce(s.refused, false) AS refused,
        CASE WHEN NOT s.refused THEN 'FIRST_RUN'
             WHEN m.active AND (m.is_main OR m.is_sub) AND m.active_mains = 1
                 AND m.acct_number IN (SELECT acct_number FROM still_failed_group) THEN 'GROUP_RETRY'
             WHEN s.refused THEN 'ROW_RETRY' END AS closed_by
    FROM accounts a LEFT JOIN member m USING (acct_id) LEFT JOIN staged_row s USING (acct_id)
)
SELECT acct_id, acct_number, acct_type,
    if(closed_by IS NULL, status, 'CLOSED') AS status,
    if(closed_by IS NULL, closed_dt, TIMESTAMP '2024-01-31') AS closed_dt,
    refused, closed_by
FROM traced
