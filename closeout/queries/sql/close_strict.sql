WITH labelled AS (
    SELECT acct_id, acct_number, acct_type, status AS old_status,
        mains > 0 AS has_main, active_subs > 0 AS has_open_sub,
        CASE WHEN is_sub AND mains = 0 THEN 'ORPHAN_SUB_NO_MAIN'
             WHEN is_sub AND active AND closed_mains > 0 THEN 'SUB_ACTIVE_MAIN_CLOSED'
             WHEN is_main AND active_subs > 0 THEN 'MAIN_CANNOT_CLOSE_SUB_OPEN'
             WHEN active THEN 'CAN_CLOSE' WHEN closed THEN 'ALREADY_CLOSED'
             ELSE 'ERROR_UNKNOWN' END AS close_status,
        TIMESTAMP '2024-01-31' AS log_date, 'batch' AS user_id
    FROM member WHERE is_requested
)
FROM labelled
UNION ALL
SELECT * REPLACE ('ROLLBACK_ERROR' AS close_status) FROM labelled
WHERE EXISTS (FROM labelled WHERE close_status NOT IN ('CAN_CLOSE', 'ALREADY_CLOSED'))
