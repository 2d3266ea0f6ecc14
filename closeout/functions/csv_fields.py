"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs unescaped quotes. A repaired line could close the wrong account or leak an
unmasked value, so lines are parsed here instead and malformed lines yield no fields.
"""

from pyspark.sql import DataFrame

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers prevent backtracking and regex stack overflows on very long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def with_csv_fields(df: DataFrame, line_col: str = "line_text") -> DataFrame:
    """Add a ``fields`` column containing each line's raw fields, or null if the line is malformed."""
    fields_expr = rf"""CASE
        WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
        WHEN {line_col} RLIKE r'\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z'
            THEN regexp_extract_all({line_col} || ',', r'({_FIELD_PATTERN}),', 1)
    END"""
    # Explode a single-element array so Catalyst does not repeat the split in every downstream filter.
    return df.selectExpr("*", f"explode(array({fields_expr})) AS fields")


def get_csv_field(position: int) -> str:
    """Return SQL for the unquoted value at a 1-based position in ``fields`` (null if missing)."""
    raw_field = f"get(fields, {position - 1})"
    unquoted = f"substring({raw_field}, 2, length({raw_field}) - 2)"
    return f"""IF(startswith({raw_field}, '"'), replace({unquoted}, '""', '"'), {raw_field})"""
