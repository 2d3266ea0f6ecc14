WITH counted AS (
    SELECT acct_number,
        count(*) FILTER (closable) AS direct_rows,
        count(*) FILTER (closable AND active_mains >= 1) AS set_based_rows,
        count(*) FILTER (closable AND active_mains = 1) AS matrix_rows,
        count(*) FILTER (active AND active_mains = 1) AS reasons_rows,
        count(*) FILTER (closable AND active_mains = 1 AND active_subs < 2) AS guarded_rows,
        count(*) FILTER (closable AND n = 1) AS singleton_rows,
        count(*) FILTER (active AND coalesce(group_error, '') NOT IN ('E1', 'E2')) AS valid_group_rows
    FROM (SELECT *, active AND (is_main OR is_sub) AS closable FROM member WHERE is_requested)
    LEFT JOIN inconsistent USING (acct_number)
    GROUP BY acct_number
)
SELECT *, list_unique([direct_rows, set_based_rows, matrix_rows, reasons_rows, guarded_rows, singleton_rows,
    valid_group_rows]) = 1 AS policies_agree
FROM counted
