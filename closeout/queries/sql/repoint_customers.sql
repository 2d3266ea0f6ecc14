WITH target AS (
    FROM mapping
    QUALIFY rank() OVER (PARTITION BY legacy_acct ORDER BY in_feed OR in_master DESC) = 1
), onward AS (
    SELECT legacy_acct, list(new_acct) AS successors FROM target WHERE new_acct <> legacy_acct GROUP BY ALL
)
SELECT customer_number, c.acct AS old_acct, if(len(successors) = 1, successors[1], c.acct) AS new_acct,
    coalesce(len(successors), 0) AS successor_count,
    CASE successor_count WHEN 0 THEN 'NOT_MIGRATED' WHEN 1 THEN 'REPOINTED' ELSE 'AMBIGUOUS' END AS outcome
FROM customer_records c LEFT JOIN onward ON legacy_acct = c.acct
