WITH planned AS (
    SELECT acct_number,
        CASE WHEN n IS NULL THEN ['NOT_FOUND', 'The master has no row with this number']
             WHEN actives = 0 THEN ['NO_ACTION_ALREADY_CLOSED', 'Every row of the group is inactive already']
             WHEN active_mains > 0 THEN ['CLOSE_MAIN_ONLY', 'Close the main; no sub is active']
             ELSE ['UNKNOWN', 'Only rows of other types are active'] END AS planned_action
    FROM requested LEFT JOIN grp USING (acct_number)
    WHERE coalesce(active_subs, 0) = 0
)
SELECT row_number() OVER (ORDER BY acct_number) AS queue_position, acct_number,
    planned_action[1] AS action_code, planned_action[2] AS action_desc
FROM planned
