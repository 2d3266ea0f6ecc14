"""Helpers for formatting SQL literals and identifiers."""

from datetime import datetime


def timestamp_literal(timestamp: datetime) -> str:
    """Return a timestamp literal that is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def text(value: str | None) -> str:
    """Return an escaped SQL string literal, or a string-typed NULL for None."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"
