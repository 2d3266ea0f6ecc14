WITH closing AS (
    SELECT acct_id, true AS closes FROM member
    WHERE active_mains = 1 AND active AND (is_main OR is_sub)
        AND acct_number IN (SELECT number_text FROM request_line WHERE verdict = 'OK')
)
SELECT acct_id, acct_number, acct_type, if(closes, 'CLOSED', status) AS status, customer_name, address, open_dt,
    if(closes, TIMESTAMP '2024-01-31', closed_dt) AS closed_dt, coalesce(closes, false) AS changed
FROM accounts LEFT JOIN closing USING (acct_id)
