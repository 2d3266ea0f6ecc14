WITH planned AS (
    SELECT *,
        CASE WHEN n IS NULL THEN ['NOT_FOUND', 'The master has no row with this number']
             WHEN actives = 0 THEN ['ALREADY_CLOSED', 'Every row of the group is inactive already']
             WHEN active_subs > 0 THEN ['CLOSE_SUB_THEN_MAIN', 'Close the active subs, then the main']
             WHEN active_mains > 0 THEN ['CLOSE_MAIN_ONLY', 'Close the main; no sub is active']
             ELSE ['UNKNOWN', 'Only rows of other types are active'] END AS planned_action,
        CASE WHEN planned_action[1] NOT LIKE 'CLOSE%' THEN NULL
             WHEN sub_hold AND active_subs > 0 THEN 'SUB' WHEN main_hold THEN 'MAIN' END AS fail_phase
    FROM requested LEFT JOIN grp USING (acct_number)
)
SELECT acct_number, planned_action[1] AS action_code, planned_action[2] AS action_desc,
    CASE WHEN fail_phase IS NOT NULL THEN 'FAIL' WHEN action_code LIKE 'CLOSE%' THEN 'SUCCESS'
         ELSE action_code END AS status,
    fail_phase, if(status = 'SUCCESS', active_mains + active_subs, 0) AS rows_closed
FROM planned
