WITH judged AS (
    SELECT *,
        CASE WHEN actives > 0 AND sub_hold AND active_subs > 0 THEN 'SUB'
             WHEN actives > 0 AND main_hold THEN 'MAIN' END AS fail_phase,
        CASE WHEN n IS NULL THEN 'NOT_FOUND' WHEN actives = 0 THEN 'ALREADY_CLOSED'
             WHEN fail_phase IS NOT NULL THEN 'FAIL' ELSE 'SUCCESS' END AS status
    FROM requested LEFT JOIN grp USING (acct_number)
)
SELECT acct_number, status, fail_phase, if(status = 'SUCCESS', active_mains + active_subs, 0) AS rows_closed,
    CASE status WHEN 'NOT_FOUND' THEN 'The master has no row with this number'
         WHEN 'ALREADY_CLOSED' THEN 'Every row of the group is inactive already'
         WHEN 'FAIL' THEN 'A hold stopped the ' || fail_phase || ' phase'
         ELSE 'All active mains and subs are closed' END AS details,
    TIMESTAMP '2024-01-31' AS log_dt
FROM judged
