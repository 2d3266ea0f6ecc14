SELECT r.acct_number, l.acct_id AS main_acct_id, l.status AS main_status,
    (SELECT count(*) FROM acct a WHERE a.acct_number = r.acct_number AND a.is_sub) AS total_subs,
    (SELECT count(*) FROM acct a WHERE a.acct_number = r.acct_number AND a.is_sub AND a.active) AS open_subs,
    (SELECT count(*) FROM acct a WHERE a.acct_number = r.acct_number AND a.is_sub AND a.closed) AS closed_subs,
    group_error
FROM requested r
LEFT JOIN (FROM member WHERE is_lead) l USING (acct_number)
LEFT JOIN inconsistent USING (acct_number)
