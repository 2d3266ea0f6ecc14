"""DuckDB SQL for the named queries, one file per query, over views named after the input tables.

The SQL works at row level, using windows, subqueries and recursion, whereas the Spark code works
on group profiles, so the two implementations are unlikely to have the same bug.
"""

from importlib.resources import files


def load_sql_statements() -> dict[str, str]:
    """Load the available SQL statements by query name, prepending the shared definitions in ``_terms.sql``."""
    scripts = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    shared_sql = scripts.pop("_terms")
    return {
        name: f"{shared_sql}SELECT * FROM (\n{scripts[name]})"
        for name in sorted(scripts)
    }
