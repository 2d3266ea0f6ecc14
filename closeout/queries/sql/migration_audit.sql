WITH image AS (
    SELECT row_number() OVER () AS entry, 'CLOSE_LEGACY' AS action_type, * FROM row_to_close
    UNION ALL
    SELECT -row_number() OVER (), 'INSERT_NEW', * FROM row_to_insert
), version AS (
    SELECT *, action_type = 'INSERT_NEW' AS is_after FROM image
    UNION ALL
    SELECT * REPLACE (TIMESTAMP '2024-01-31' AS close_date, 'CLOSED' AS status), true FROM image WHERE entry > 0
), rendered AS (
    SELECT *, '{' || concat_ws(',',
        '"AccountNumber":' || to_json(account_number),
        '"AccountType":' || to_json(account_type),
        '"CustomerName":' || to_json(customer_name),
        '"Address":' || to_json(address),
        '"OpenDate":' || replace(to_json(open_date), ' ', 'T'),
        '"CloseDate":' || replace(to_json(close_date), ' ', 'T'),
        '"Status":' || to_json(status)) || '}' AS state
    FROM version
)
SELECT action_type, if(entry > 0, account_number, NULL) AS legacy_account, account_number AS new_account,
    account_type, max(state) FILTER (NOT is_after) AS before_state, max(state) FILTER (is_after) AS after_state
FROM rendered GROUP BY entry, action_type, account_number, account_type
