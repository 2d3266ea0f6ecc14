WITH synced AS (
    SELECT customer_number, c.acct AS old_acct,
        if(customer_number IN (SELECT acct_number FROM accounts), customer_number, c.acct) AS new_acct
    FROM customer_records c
), counted AS (
    SELECT
        (SELECT count(*) FROM synced a JOIN synced b USING (customer_number)
         WHERE a.old_acct IS DISTINCT FROM b.new_acct) AS expected_update_count,
        (SELECT count(*) FROM synced WHERE old_acct IS DISTINCT FROM new_acct) AS actual_update_count
)
SELECT *, expected_update_count = actual_update_count AS "committed", if("committed", NULL, 50001) AS error_num
FROM counted
