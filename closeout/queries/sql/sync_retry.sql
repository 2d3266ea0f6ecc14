WITH judged AS (
    SELECT *,
        CASE WHEN count(customer_number) OVER (PARTITION BY customer_number) > 1 THEN 'SET_ASIDE'
             WHEN NOT EXISTS (FROM accounts WHERE acct_number = customer_number) THEN 'NO_MATCH'
             WHEN c.acct = customer_number THEN 'UNCHANGED' ELSE 'UPDATED' END AS outcome
    FROM customer_records c
)
SELECT customer_number, if(outcome = 'UPDATED', customer_number, j.acct) AS acct, status, modify_date, outcome
FROM judged j
