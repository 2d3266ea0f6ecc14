SELECT acct_number, phase,
    CASE WHEN coalesce(phase, '') NOT IN ('SUB', 'MAIN') THEN 'UNKNOWN_PHASE'
         WHEN n IS NULL THEN 'UNKNOWN_NUMBER'
         WHEN NOT is_requested THEN 'NOT_REQUESTED'
         WHEN active_mains <> 1 THEN 'NOT_ELIGIBLE'
         WHEN phase = 'SUB' AND active_subs = 0 THEN 'NO_ACTIVE_SUB' ELSE 'STOPS_CLOSURE' END AS effect,
    if(effect = 'STOPS_CLOSURE', 1 + active_subs, 0) AS rows_kept_active
FROM (SELECT DISTINCT acct_number, upper(rtrim(fail_on, ' ')) AS phase FROM account_holds)
LEFT JOIN grp USING (acct_number)
