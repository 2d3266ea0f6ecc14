WITH in_error AS (
    SELECT acct_number FROM inconsistent JOIN requested USING (acct_number) WHERE group_error IN ('E1', 'E2')
), closing AS (FROM member ANTI JOIN in_error USING (acct_number) WHERE is_requested AND active)
SELECT (SELECT count(*) FROM closing) AS closed_count,
    (SELECT count(*) FROM in_error) AS error_count,
    (SELECT count(*) FROM requested ANTI JOIN in_error USING (acct_number) ANTI JOIN closing USING (acct_number))
        AS skipped_count,
    TIMESTAMP '2024-01-31' AS run_date
