"""Length-preserving masking that replaces each value with random digits.

The digits are derived from a row's key or position, never from the masked value. They reveal only
its length, and equal values do not stay equal after masking.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from closeout.functions.csv_fields import get_csv_field, with_csv_fields
from closeout.functions.draws import RandomDraws
from closeout.functions.sql_text import quoted

PERSONAL_COLUMNS = ("acct_number", "customer_name", "address")


def mask_columns(
    df: DataFrame,
    columns: Sequence[str],
    seed: int,
    key: str = "acct_id",
    *,
    keep_nulls: bool = False,
) -> DataFrame:
    """Mask string columns. Nulls become empty strings unless ``keep_nulls`` is set.

    ``key`` seeds the digits and must be a unique column that is not masked.
    """
    if key.lower() in (name.lower() for name in columns):
        raise ValueError(
            f"{key} decides the digits, so it cannot be one of the masked columns"
        )
    draws = RandomDraws(seed, quoted(key))
    masked = {
        name: expr(draws.digits(name, f"length({quoted(name)})")) for name in columns
    }
    if keep_nulls:
        masked = {
            name: when(col(quoted(name)).isNotNull(), digits)
            for name, digits in masked.items()
        }
    return df.withColumns(masked)


def mask_csv_lines(lines: DataFrame, seed: int, num_fields: int = 4) -> DataFrame:
    """Mask the extract feed. Headers are preserved; other lines become exactly ``num_fields`` quoted fields.

    Extra fields are dropped, and a malformed line yields empty fields rather than being partially masked.
    """
    draws = RandomDraws(seed, "file_name", "line_no")
    fields_by_length_col = {
        f"length{position}": get_csv_field(position)
        for position in range(1, num_fields + 1)
    }
    with_lengths = with_csv_fields(lines.filter("feed = 'extract'")).selectExpr(
        "*",
        *(
            f"IF(line_no = 1, NULL, coalesce(length({field_sql}), 0)) AS {name}"
            for name, field_sql in fields_by_length_col.items()
        ),
    )
    masked_fields = ", ".join(draws.digits(name, name) for name in fields_by_length_col)
    return with_lengths.selectExpr(
        "file_name",
        "line_no",
        f"""IF(line_no = 1, line_text, '"' || concat_ws('","', {masked_fields}) || '"') AS masked_line""",
        *fields_by_length_col,
    )
