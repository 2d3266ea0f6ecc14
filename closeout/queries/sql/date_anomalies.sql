SELECT acct_id, acct_number, status, open_dt, closed_dt,
    CASE WHEN closed AND closed_dt IS NULL THEN 'CLOSED_WITHOUT_DATE'
         WHEN active AND closed_dt IS NOT NULL THEN 'ACTIVE_WITH_CLOSE_DATE'
         WHEN closed_dt < open_dt THEN 'CLOSED_BEFORE_OPENED'
         WHEN open_dt > TIMESTAMP '2024-01-31' OR closed_dt > TIMESTAMP '2024-01-31' THEN 'IN_THE_FUTURE'
         WHEN open_dt IS NULL THEN 'NO_OPEN_DATE' END AS anomaly
FROM acct WHERE anomaly IS NOT NULL
