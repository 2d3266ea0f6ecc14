WITH failed AS (
    SELECT *, CASE WHEN sub_hold AND active_subs > 0 THEN 'SUB' WHEN main_hold THEN 'MAIN' END AS fail_phase
    FROM grp WHERE is_requested AND active_mains + active_subs > 0 AND fail_phase IS NOT NULL
)
SELECT acct_number, 'FAIL' AS result, fail_phase, if(fail_phase = 'SUB', 60001, 60002) AS error_num,
    format('Business failure while closing account {}: a hold stopped the {} phase', acct_number, fail_phase)
        AS error_msg,
    active_mains + active_subs AS rows_kept_active
FROM failed
