FROM accounts WHERE acct_number IN (FROM requested)
