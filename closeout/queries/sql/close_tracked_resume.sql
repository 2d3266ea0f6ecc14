WITH to_run AS (
    SELECT acct_number, 'RESUMED' AS origin FROM close_progress WHERE process_status = 'PENDING'
    UNION ALL
    SELECT acct_number, 'NEW' FROM requested ANTI JOIN close_progress USING (acct_number)
), ran AS (
    SELECT *,
        CASE WHEN n IS NULL THEN if(acct_number IN (SELECT acct_number FROM hold), 'FAIL', 'NO_ACTION')
             WHEN actives = 0 THEN 'NO_ACTION'
             WHEN main_hold OR (sub_hold AND active_subs > 0) THEN 'FAIL' ELSE 'SUCCESS' END AS process_status
    FROM to_run LEFT JOIN grp USING (acct_number)
)
SELECT acct_number, origin, process_status, TIMESTAMP '2024-01-31' AS process_dt,
    if(process_status = 'SUCCESS', active_mains + active_subs, 0) AS rows_closed
FROM ran
UNION ALL
SELECT acct_number, 'KEPT', process_status, process_dt, 0 FROM close_progress WHERE process_status <> 'PENDING'
