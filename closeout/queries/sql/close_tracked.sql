WITH planned AS (
    SELECT acct_number, coalesce(mains, 0) AS mains, coalesce(subs, 0) AS subs, coalesce(n, 0) AS n,
        CASE WHEN acct_number NOT IN (FROM requested) THEN 'FORCED_FAILURE' WHEN g.n IS NULL THEN 'NOT_FOUND'
             WHEN actives = 0 THEN 'NO_ACTION_ALREADY_CLOSED' WHEN active_subs > 0 THEN 'CLOSE_SUB_THEN_MAIN'
             ELSE 'CLOSE_MAIN_ONLY' END AS action_code,
        acct_number IN (SELECT acct_number FROM hold) AS held, sub_hold, main_hold
    FROM (FROM requested UNION SELECT acct_number FROM hold)
    LEFT JOIN (FROM grp WHERE is_requested) g USING (acct_number)
), ran AS (
    SELECT *,
        CASE WHEN action_code IN ('FORCED_FAILURE', 'NOT_FOUND') AND held THEN ['FAIL', 'The number is held']
             WHEN action_code NOT LIKE 'CLOSE%' THEN ['NO_ACTION', 'There is nothing to close']
             WHEN action_code = 'CLOSE_SUB_THEN_MAIN' AND sub_hold THEN ['FAIL', 'A hold stopped the SUB phase']
             WHEN main_hold THEN ['FAIL', 'A hold stopped the MAIN phase']
             ELSE ['SUCCESS', 'All active mains and subs are closed'] END AS outcome
    FROM planned
)
SELECT r.acct_number, action_code, mains AS expected_main_cnt, subs AS expected_sub_cnt, n AS expected_total_cnt,
    count(*) FILTER (is_main) AS actual_main_cnt, count(*) FILTER (is_sub) AS actual_sub_cnt,
    count(acct_id) AS actual_total_cnt, outcome[1] AS process_status, outcome[2] AS process_details
FROM ran r
LEFT JOIN (FROM acct WHERE closed OR (active AND (is_main OR is_sub))) a
    ON a.acct_number = if(outcome[1] = 'SUCCESS', r.acct_number, NULL)
GROUP BY ALL
