WITH change AS (
    SELECT *, (upper(rtrim(prev_status, ' ')), prev_closed_dt) AS was, (upper(rtrim(new_status, ' ')), new_closed_dt) AS became
    FROM logged_change SEMI JOIN succeeded_run USING (run_id)
    WINDOW account AS (PARTITION BY acct_id ORDER BY run_dt, audit_id)
    QUALIFY was IS DISTINCT FROM lag(was) OVER account OR became IS DISTINCT FROM lag(became) OVER account
),
numbered AS (
    SELECT *, row_number() OVER account AS version, lead(run_dt) OVER account AS valid_to,
        row_number() OVER account > 1 AND was IS DISTINCT FROM lag(became) OVER account AS gap_before
    FROM change WINDOW account AS (PARTITION BY acct_id ORDER BY run_dt, audit_id)
)
SELECT acct_id, version, audit_id, new_status AS status, new_closed_dt AS closed_dt,
    run_dt AS valid_from, valid_to, gap_before
FROM numbered
UNION ALL
SELECT acct_id, 0, NULL, prev_status, prev_closed_dt, NULL, run_dt, false FROM numbered WHERE version = 1
