WITH RECURSIVE reach(legacy_acct, target) AS (
    FROM step WHERE legacy_acct IN (SELECT account_number FROM customer_accounts)
    UNION
    SELECT r.legacy_acct, s.new_acct FROM reach r JOIN step s ON s.legacy_acct = target
),
final_move AS (FROM reach WHERE target NOT IN (SELECT legacy_acct FROM step)),
moved_before AS (
    FROM reach
    WHERE target <> legacy_acct AND target IN (SELECT account_number FROM customer_accounts UNION FROM migrated_feed)
),
closing AS (
    FROM customer_accounts WHERE close_date IS NULL AND account_number IN (SELECT legacy_acct FROM final_move)
)
SELECT *, 'KEPT' AS row_action FROM (FROM customer_accounts EXCEPT ALL FROM closing)
UNION ALL
SELECT * REPLACE (TIMESTAMP '2024-01-31' AS close_date, 'CLOSED' AS status), 'CLOSED' FROM closing
UNION ALL
SELECT target, account_type, customer_name, address, TIMESTAMP '2024-01-31', NULL, 'OPEN', 'INSERTED'
FROM closing JOIN (FROM final_move ANTI JOIN moved_before USING (legacy_acct)) ON legacy_acct = account_number
