-- Terms that the statements share.
WITH
requested AS (SELECT DISTINCT acct_number FROM close_requests WHERE acct_number IS NOT NULL),
hold AS (
    SELECT DISTINCT acct_number, upper(rtrim(fail_on, ' ')) AS phase
    FROM account_holds
    WHERE acct_number IS NOT NULL AND upper(rtrim(fail_on, ' ')) IN ('SUB', 'MAIN')
),
acct AS (
    SELECT *,
        coalesce(upper(rtrim(status, ' ')) = 'ACTIVE', false) AS active,
        coalesce(upper(rtrim(status, ' ')) = 'CLOSED', false) AS closed,
        coalesce(acct_type = 1, false) AS is_main,
        coalesce(acct_type = 2, false) AS is_sub
    FROM accounts
),
-- Each row of a group, with the group's counts.
member AS (
    SELECT *,
        count(*) OVER g AS n,
        count(*) FILTER (active) OVER g AS actives,
        count(*) FILTER (closed) OVER g AS closeds,
        count(*) FILTER (is_main) OVER g AS mains,
        count(*) FILTER (is_sub) OVER g AS subs,
        count(*) FILTER (is_main AND active) OVER g AS active_mains,
        count(*) FILTER (is_sub AND active) OVER g AS active_subs,
        count(*) FILTER (is_main AND closed) OVER g AS closed_mains,
        is_main AND row_number() OVER (PARTITION BY acct_number, is_main ORDER BY acct_id) = 1 AS is_lead,
        acct_number IN (FROM requested) AS is_requested,
        acct_number IN (SELECT acct_number FROM hold WHERE phase = 'SUB') AS sub_hold,
        acct_number IN (SELECT acct_number FROM hold WHERE phase = 'MAIN') AS main_hold
    FROM acct
    WHERE acct_number IS NOT NULL
    WINDOW g AS (PARTITION BY acct_number)
),
grp AS (
    SELECT DISTINCT acct_number, n, actives, closeds, mains, subs, active_mains, active_subs,
        closed_mains, is_requested, sub_hold, main_hold
    FROM member
),
unknown_number AS (FROM requested ANTI JOIN accounts USING (acct_number)),
inconsistent AS (
    SELECT acct_number,
        CASE WHEN l.closed AND g.active_subs > 0 THEN 'E1'
             WHEN l.active AND g.active_subs > 0 THEN 'E2'
             WHEN l.acct_id IS NULL AND g.active_subs > 0 THEN 'E3'
             WHEN l.acct_id IS NULL AND g.subs > 0 THEN 'E4' END AS group_error
    FROM grp g LEFT JOIN (FROM member WHERE is_lead) l USING (acct_number)
    WHERE group_error IS NOT NULL
),
logged_change AS (FROM close_audit WHERE status_flag = 'SUCCESS' AND acct_id IS NOT NULL),
succeeded_run AS (SELECT DISTINCT run_id FROM run_events WHERE status = 'SUCCESS'),
failed_group AS (
    SELECT acct_number, run_dt AS last_failed_dt,
        count(*) FILTER (status_flag = 'FAIL') OVER (PARTITION BY acct_number) AS failed_attempts
    FROM close_audit
    WHERE acct_number IS NOT NULL AND action_type LIKE 'CLOSE%' AND status_flag IN ('SUCCESS', 'FAIL')
    QUALIFY row_number() OVER (PARTITION BY acct_number ORDER BY run_dt DESC, audit_id DESC) = 1
        AND status_flag = 'FAIL'
),
-- The rows that a closure by number and type attempts, and the failed groups of which it closes none.
staged_row AS (
    SELECT acct_id, acct_number, main_hold OR (sub_hold AND bool_or(is_sub) OVER (PARTITION BY acct_number)) AS refused
    FROM (FROM member QUALIFY count(*) OVER (PARTITION BY acct_number, acct_type) = 1)
        SEMI JOIN close_requests USING (acct_number, acct_type)
    WHERE active AND (is_main OR is_sub)
),
still_failed_group AS (FROM failed_group ANTI JOIN (FROM staged_row WHERE NOT refused) USING (acct_number)),
-- The actions planned on the working copy, and each row on its way through that closure and the merge.
review AS (SELECT DISTINCT acct_id, status AS reviewed_status, closed_dt AS reviewed_closed_dt FROM reviewed_changes),
planned_action AS (
    SELECT acct_number, if(bool_or(is_sub), 'CLOSE_SUB_THEN_MAIN', 'CLOSE_MAIN_ONLY') AS plan_action,
        count(*) AS expected
    FROM acct LEFT JOIN review r USING (acct_id) SEMI JOIN requested USING (acct_number)
    WHERE (is_main OR is_sub) AND upper(rtrim(if(r.acct_id IS NULL, status, reviewed_status), ' ')) = 'ACTIVE'
    GROUP BY acct_number
),
reviewed_row AS (
    SELECT *,
        targeted AND plan_status = 'SUCCESS' AS closed_by_plan,
        if(closed_by_plan, 'CLOSED', status) AS status_between,
        if(closed_by_plan, TIMESTAMP '2024-01-31', closed_dt) AS closed_dt_between,
        upper(rtrim(status_between, ' ')) AS code_between,
        upper(rtrim(reviewed_status, ' ')) AS code_reviewed,
        CASE WHEN code_between <> code_reviewed
            THEN if(code_reviewed = 'CLOSED', 'CLOSE', if(code_between = 'CLOSED', 'REOPEN', 'OTHER'))
        END AS merge_action
    FROM (
        SELECT *,
            CASE expected = count(*) FILTER (targeted) OVER (PARTITION BY acct_number)
                WHEN true THEN 'SUCCESS' WHEN false THEN 'FAIL' END AS plan_status
        FROM (
            SELECT *,
                active AND plan_action IS NOT NULL AND (is_main OR is_sub AND plan_action = 'CLOSE_SUB_THEN_MAIN')
                    AS targeted
            FROM acct LEFT JOIN planned_action USING (acct_number) LEFT JOIN review USING (acct_id)
        )
    )
),
mapping AS (
    SELECT *, NOT bool_or(in_feed OR in_master) OVER (PARTITION BY legacy_acct) AS needs_creation
    FROM (
        SELECT DISTINCT legacy_acct, new_acct,
            EXISTS (FROM migrated_feed f WHERE f.new_acct = m.new_acct) AS in_feed,
            EXISTS (FROM customer_accounts WHERE account_number = m.new_acct) AS in_master
        FROM account_map m
        WHERE new_acct IS NOT NULL AND legacy_acct IN (SELECT account_number FROM customer_accounts)
    )
),
row_to_close AS (
    FROM customer_accounts
    WHERE close_date IS NULL AND account_number IN (SELECT legacy_acct FROM mapping)
),
row_to_insert AS (
    SELECT new_acct AS account_number, account_type, customer_name, address,
        TIMESTAMP '2024-01-31' AS open_date, NULL::TIMESTAMP AS close_date, 'OPEN' AS status
    FROM mapping JOIN customer_accounts c ON c.account_number = legacy_acct
    WHERE needs_creation AND c.close_date IS NULL
),
counted_mapping AS (
    SELECT *,
        (SELECT count(*) FROM row_to_close WHERE account_number = legacy_acct) AS legacy_active_count,
        (SELECT count(*) FROM row_to_insert WHERE account_number = new_acct) AS to_insert_count
    FROM mapping
),
step AS (SELECT DISTINCT legacy_acct, new_acct FROM account_map WHERE legacy_acct <> new_acct),
request_line AS (
    SELECT file_name, line_no, field[1] AS number_text, field[2] AS type_text, field[3] AS status_text,
        CASE WHEN trim(line_text, ' ') = '' THEN 'BLANK'
             WHEN NOT well_formed THEN 'MALFORMED'
             WHEN number_text = 'acct_number' THEN 'HEADER'
             WHEN number_text IS NULL OR length(number_text) > 50 THEN 'BAD_NUMBER'
             WHEN NOT regexp_full_match(type_text, '[0-9]{1,9}') THEN 'BAD_TYPE'
             ELSE 'OK' END AS verdict
    FROM (
        SELECT *,
            regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){1,3}') AS well_formed,
            [nullif(trim(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, ' '), '')
             FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS field
        FROM inbound_lines
        WHERE feed = 'close' AND line_no > 1
    )
)
