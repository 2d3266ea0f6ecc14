WITH judged AS (
    SELECT *, active_mains > 1 OR active_subs > 1 AS has_duplicates,
        active_mains > 0 AND NOT has_duplicates AS eligible_close
    FROM grp WHERE is_requested
), validated AS (
    SELECT *, NOT bool_or(eligible_close AND actives > active_mains + active_subs) OVER () AS passed FROM judged
)
SELECT acct_number, has_duplicates, eligible_close,
    CASE WHEN eligible_close THEN if(active_subs > 0, 'CLOSE_SUB_AND_MAIN', 'CLOSE_MAIN')
         WHEN has_duplicates OR active_subs > 0 THEN 'DO_NOT_CLOSE' ELSE 'SKIP' END AS action_type,
    if(eligible_close, actives, 0) AS expected_to_close,
    if(eligible_close AND passed, active_mains + active_subs, 0) AS actual_closed,
    passed AS "committed"
FROM validated
