SELECT legacy_acct, new_acct, legacy_active_count, to_insert_count,
    legacy_active_count = to_insert_count AS counts_match
FROM counted_mapping
