WITH RECURSIVE link(one, other) AS (FROM step UNION SELECT new_acct, legacy_acct FROM step),
-- Only a number below all of its neighbours can be the smallest of its family.
reach(origin, acct_number) AS (
    SELECT one, one FROM link GROUP BY one HAVING one < min(other)
    UNION
    SELECT origin, other FROM reach JOIN link ON one = acct_number
),
family AS (
    SELECT acct_number, min(origin) AS family_id,
        (SELECT count(*) FROM customer_accounts WHERE account_number = acct_number AND close_date IS NULL) AS active
    FROM reach GROUP BY acct_number
)
SELECT acct_number, family_id, count(*) OVER f AS family_numbers, (sum(active) OVER f)::BIGINT AS family_active_rows
FROM family WINDOW f AS (PARTITION BY family_id)
