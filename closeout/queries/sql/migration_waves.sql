WITH RECURSIVE walk_back(legacy_acct, reached, visited) AS (
    SELECT DISTINCT legacy_acct, legacy_acct, []::VARCHAR[] FROM step
    UNION ALL
    SELECT w.legacy_acct, s.legacy_acct, list_append(visited, reached)
    FROM walk_back w JOIN step s ON s.new_acct = reached
    WHERE NOT list_contains(visited, reached)
), walked AS (
    SELECT legacy_acct, max(len(visited)) AS longest, bool_or(list_contains(visited, reached)) AS blocked
    FROM walk_back GROUP BY legacy_acct
)
SELECT legacy_acct, if(blocked, NULL, longest + 1)::INTEGER AS wave, blocked FROM walked
