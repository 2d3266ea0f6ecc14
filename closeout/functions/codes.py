"""SQL expressions for account codes, shared by all business rules.

The predicates never return null, so they can be negated and counted safely on dirty data.
"""


def normalize_code(column: str) -> str:
    """Return SQL that normalizes a code so comparisons ignore case and trailing spaces."""
    return f"upper(rtrim({column}))"


IS_MAIN = "(acct_type <=> 1)"
IS_SUB = "(acct_type <=> 2)"
IS_MAIN_OR_SUB = f"({IS_MAIN} OR {IS_SUB})"
IS_ACTIVE = f"({normalize_code('status')} <=> 'ACTIVE')"
IS_CLOSED = f"({normalize_code('status')} <=> 'CLOSED')"

# Prefix for audit actions that apply to a single row rather than its group.
ROW_SCOPE_PREFIX = "ROW_"

# Error codes used in logs and failure messages.
SYNC_COUNT_MISMATCH = 50001
SUB_HOLD_ERROR = 60001
MAIN_HOLD_ERROR = 60002
UNKNOWN_REASON = 90001
CLOSE_COUNT_MISMATCH = 90002
