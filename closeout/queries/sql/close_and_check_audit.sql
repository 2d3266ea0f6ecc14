WITH attempt AS (
    SELECT *, NOT (main_hold OR (sub_hold AND active_subs > 0)) AS closes
    FROM member WHERE is_requested AND active_mains = 1 AND active AND (is_main OR is_sub)
),
entry AS (
    SELECT audit_id AS old_audit_id, run_dt, acct_id, acct_number, action_type, prev_status, new_status,
        new_closed_dt, status_flag,
        coalesce(status_flag = 'SUCCESS' AND acct_id IS NOT NULL AND run_id IN (FROM succeeded_run), false) AS counts
    FROM close_audit
    UNION ALL
    SELECT NULL, TIMESTAMP '2024-01-31', acct_id, acct_number,
        if(active_subs > 0, 'CLOSE_SUB_AND_MAIN', 'CLOSE_MAIN'), status, if(closes, 'CLOSED', NULL),
        if(closes, TIMESTAMP '2024-01-31', NULL), if(closes, 'SUCCESS', 'FAIL'), closes
    FROM attempt
),
new_master AS (
    SELECT acct_id, if(closes, 'CLOSED', a.status) AS status,
        if(closes, TIMESTAMP '2024-01-31', a.closed_dt) AS closed_dt
    FROM accounts a LEFT JOIN attempt USING (acct_id)
)
SELECT e.* EXCLUDE (counts),
    CASE WHEN counts AND 1 = row_number() OVER (
        PARTITION BY e.acct_id, counts ORDER BY run_dt DESC, old_audit_id DESC NULLS FIRST
    ) THEN m.acct_id IS NOT NULL AND m.closed_dt IS NOT DISTINCT FROM new_closed_dt
        AND upper(rtrim(m.status, ' ')) IS NOT DISTINCT FROM upper(rtrim(new_status, ' ')) END AS in_master
FROM entry e LEFT JOIN new_master m ON m.acct_id = e.acct_id
