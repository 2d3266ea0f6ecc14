SELECT run_id, 'BOTH' AS level, action_type, status_flag, count(*) AS total FROM close_audit GROUP BY ALL
UNION ALL
SELECT run_id, 'ACTION', action_type, NULL, count(*) FROM close_audit GROUP BY run_id, action_type
UNION ALL
SELECT run_id, 'STATUS', NULL, status_flag, count(*) FROM close_audit GROUP BY run_id, status_flag
