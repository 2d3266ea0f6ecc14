WITH judged AS (
    SELECT *,
        CASE WHEN active_mains > 0 THEN if(active_subs > 0, 'CLOSE_SUB_AND_MAIN', 'CLOSE_MAIN')
             ELSE if(active_subs > 0, 'DO_NOT_CLOSE', 'SKIP') END AS action_type,
        active_mains > 0 AND actives > active_mains + active_subs AS set_aside,
        active_mains > 0 AND NOT set_aside AS eligible
    FROM member WHERE is_requested
)
SELECT acct_number, action_type, set_aside, count(*) AS total_per_acct,
    count(*) FILTER (is_main) AS total_main,
    count(*) FILTER (is_sub) AS total_sub,
    count(*) FILTER (active) AS total_active,
    count(*) FILTER (active AND eligible) AS total_active_eligible,
    count(status) FILTER (NOT active) AS total_closed,
    count(status) FILTER (NOT active AND eligible) AS total_closed_eligible,
    count(*) FILTER (eligible AND active AND (is_main OR is_sub)) AS actual_total_updated,
    count(*) FILTER (eligible AND active AND is_main) AS actual_main_updated,
    count(*) FILTER (eligible AND active AND is_sub) AS actual_sub_updated
FROM judged GROUP BY ALL
