WITH form AS (
    SELECT *, ltrim(upper(regexp_replace(acct_number, '[^\pL\pM\pN]', '', 'g')), '0') AS loose
    FROM (SELECT acct_number, is_requested FROM grp UNION ALL SELECT acct_number, NULL FROM unknown_number)
)
SELECT u.acct_number, count(k.acct_number) AS candidates,
    if(candidates = 1, any_value(k.acct_number), NULL) AS suggested_number,
    if(candidates = 1, any_value(k.is_requested), NULL) AS already_requested
FROM (FROM form WHERE is_requested IS NULL) u
LEFT JOIN (FROM form WHERE is_requested IS NOT NULL AND loose <> '') k USING (loose)
GROUP BY u.acct_number
