WITH listing AS (
    SELECT *, row_number() OVER (PARTITION BY acct_number ORDER BY batch_id) = 1 AS is_first,
        min(batch_id) OVER (PARTITION BY acct_number) AS first_batch
    FROM (SELECT DISTINCT batch_id, acct_number FROM close_requests WHERE acct_number IS NOT NULL)
), seen AS (
    SELECT *, if(is_first, active_mains, 0) AS mains_left, if(is_first, active_subs, 0) AS subs_left,
        actives - active_mains - active_subs AS others_left
    FROM listing LEFT JOIN grp USING (acct_number)
)
SELECT batch_id, acct_number,
    CASE WHEN n IS NULL THEN 'NOT_FOUND' WHEN mains_left + subs_left + others_left = 0 THEN 'ALREADY_CLOSED'
         WHEN subs_left > 0 THEN 'CLOSE_SUB_THEN_MAIN' WHEN mains_left > 0 THEN 'CLOSE_MAIN_ONLY'
         ELSE 'UNKNOWN' END AS action_code,
    coalesce(mains_left + subs_left, 0) AS rows_closed,
    if(active_mains + active_subs > 0, first_batch, NULL) AS closed_by_batch
FROM seen
