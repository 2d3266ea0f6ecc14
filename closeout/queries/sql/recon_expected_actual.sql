WITH reviewed AS (
    SELECT DISTINCT acct_id, acct_number, action_code ILIKE 'CLOSE%' AS expected,
        close_applied AND upper(rtrim(status, ' ')) = 'CLOSED'
            AND acct_id IN (SELECT acct_id FROM acct WHERE active) AS actual
    FROM reviewed_changes
)
SELECT if(grouping(acct_number) = 1, 'TOTAL', 'GROUP') AS level, acct_number,
    count(*) FILTER (expected) AS expected_to_close, count(*) FILTER (actual) AS actual_closed,
    expected_to_close = actual_closed AS balanced
FROM reviewed GROUP BY ROLLUP (acct_number)
