"""Column expressions for account codes, decision tables, CSV parsing and deterministic random values."""
