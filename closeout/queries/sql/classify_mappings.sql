SELECT legacy_acct, new_acct, in_feed, in_master, needs_creation FROM mapping
