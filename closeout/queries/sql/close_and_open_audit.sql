SELECT account_number, if(close_date IS NULL, 'CLOSE OLD ACCOUNT', 'NO ACTION') AS action_taken,
    open_date AS open_date_before, close_date AS close_date_before, open_date AS open_date_after,
    coalesce(close_date, TIMESTAMP '2024-01-31') AS close_date_after
FROM customer_accounts
WHERE EXISTS (FROM account_map WHERE legacy_acct = account_number AND new_acct IS NOT NULL)
