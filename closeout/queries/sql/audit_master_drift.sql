WITH latest AS (
    FROM logged_change SEMI JOIN succeeded_run USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY acct_id ORDER BY run_dt DESC, audit_id DESC) = 1
)
SELECT l.acct_id,
    CASE WHEN a.acct_id IS NULL THEN 'MISSING'
         WHEN upper(rtrim(status, ' ')) IS DISTINCT FROM upper(rtrim(new_status, ' ')) THEN 'STATUS_DIFFERS'
         WHEN closed_dt IS DISTINCT FROM new_closed_dt THEN 'DATE_DIFFERS' END AS finding,
    audit_id, new_status AS audit_status, new_closed_dt AS audit_closed_dt,
    status AS master_status, closed_dt AS master_closed_dt
FROM latest l LEFT JOIN accounts a ON a.acct_id = l.acct_id
WHERE finding IS NOT NULL
UNION ALL
SELECT acct_id, 'UNAUDITED', NULL, NULL, NULL, status, closed_dt
FROM acct ANTI JOIN latest USING (acct_id)
WHERE closed AND closed_dt >= (SELECT min(run_dt) FROM close_audit)
