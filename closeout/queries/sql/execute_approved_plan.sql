WITH approved AS (
    SELECT DISTINCT acct_id, acct_number, upper(rtrim(action_code, ' ')) AS planned
    FROM reviewed_changes WHERE planned IN ('CLOSE_SUB', 'CLOSE_MAIN') AND acct_number IS NOT NULL
),
verdict AS (
    SELECT acct_number, count(*) AS expected_to_close,
        count(*) FILTER (acct_id IN (SELECT acct_id FROM acct WHERE active)) AS closable,
        CASE WHEN bool_or(planned = 'CLOSE_SUB')
                AND acct_number IN (SELECT acct_number FROM hold WHERE phase = 'SUB') THEN 60001
             WHEN acct_number IN (SELECT acct_number FROM hold WHERE phase = 'MAIN') THEN 60002
             WHEN NOT bool_and(acct_id IN (SELECT acct_id FROM acct WHERE active)) THEN 90002 END AS error_num
    FROM approved GROUP BY acct_number
),
closed_now AS (
    FROM acct
    WHERE closed OR acct_id IN (SELECT acct_id FROM approved JOIN verdict USING (acct_number) WHERE error_num IS NULL)
)
SELECT v.*, if(error_num IS NULL, 'SUCCESS', 'FAIL') AS process_status,
    if(error_num IS NULL, expected_to_close, 0) AS rows_closed,
    count(*) FILTER (is_main) AS actual_main_cnt, count(*) FILTER (is_sub) AS actual_sub_cnt,
    count(acct_id) AS actual_total_cnt
FROM verdict v LEFT JOIN closed_now c ON c.acct_number = if(error_num IS NULL, v.acct_number, NULL)
GROUP BY ALL
