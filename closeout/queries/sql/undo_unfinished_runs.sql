WITH latest AS (
    FROM logged_change QUALIFY row_number() OVER (PARTITION BY acct_id ORDER BY run_dt DESC, audit_id DESC) = 1
), judged AS (
    SELECT l.*, status, closed_dt,
        CASE WHEN a.acct_id IS NULL THEN 'MISSING'
             WHEN upper(rtrim(status, ' ')) IS DISTINCT FROM upper(rtrim(new_status, ' ')) THEN 'UNTOUCHED'
             WHEN closed_dt IS DISTINCT FROM new_closed_dt THEN 'UNTOUCHED' ELSE 'RESTORED' END AS outcome
    FROM latest l LEFT JOIN accounts a ON a.acct_id = l.acct_id
    WHERE run_id IN (SELECT run_id FROM run_events EXCEPT FROM succeeded_run)
)
SELECT acct_id, audit_id, run_id, outcome, if(outcome = 'RESTORED', prev_status, status) AS status,
    if(outcome = 'RESTORED', prev_closed_dt, closed_dt) AS closed_dt
FROM judged
