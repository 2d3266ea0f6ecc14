SELECT time_bucket(INTERVAL 5 MINUTES, run_dt) AS window_start, action_type, count(*) AS total_rows,
    count(*) FILTER (status_flag = 'SUCCESS') AS success_rows,
    count(*) FILTER (status_flag = 'FAIL') AS fail_rows,
    count(*) FILTER (status_flag IS NULL) AS unfinished_rows,
    max(run_dt) AS last_run_dt
FROM close_audit GROUP BY ALL
