WITH RECURSIVE walk(legacy_acct, reached, visited) AS (
    SELECT legacy_acct, new_acct, [legacy_acct] FROM step
    UNION ALL
    SELECT w.legacy_acct, s.new_acct, list_append(visited, reached)
    FROM walk w JOIN step s ON s.legacy_acct = reached
    WHERE NOT list_contains(visited, reached)
)
SELECT legacy_acct, reached AS final_acct, min(len(visited))::INTEGER AS hops
FROM (SELECT DISTINCT legacy_acct FROM step)
LEFT JOIN (FROM walk WHERE reached NOT IN (SELECT legacy_acct FROM step)) USING (legacy_acct)
GROUP BY ALL
