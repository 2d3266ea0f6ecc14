SELECT DISTINCT r.acct_id, r.acct_number AS reviewed_number, r.status AS reviewed_status,
    r.closed_dt AS reviewed_closed_dt, a.status AS master_status, a.closed_dt AS master_closed_dt,
    CASE WHEN a.acct_id IS NULL THEN 'MISSING'
         WHEN a.acct_number IS DISTINCT FROM r.acct_number THEN 'RENUMBERED'
         WHEN closed AND a.closed_dt IS DISTINCT FROM r.closed_dt THEN 'CLOSED_MEANWHILE'
         WHEN NOT (active OR closed) THEN 'NO_LONGER_ACTIVE'
         WHEN r.closed_dt IS NULL OR upper(rtrim(r.status, ' ')) IS DISTINCT FROM 'CLOSED' THEN 'INCOMPLETE'
    END AS "conflict"
FROM reviewed_changes r LEFT JOIN acct a ON a.acct_id = r.acct_id
WHERE close_applied AND "conflict" IS NOT NULL
