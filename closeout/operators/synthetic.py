"""Generate synthetic test tables of any size. Output is deterministic for a given seed on any cluster."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closeout.functions.draws import RandomDraws
from closeout.operators.numbering import repeat_rows

ID_WIDTHS = (7, 8, 9, 6)
ROWS_PER_TASK = 4_000_000


def generate_ids(spark: SparkSession, rows: int, seed: int) -> DataFrame:
    """Generate numeric string IDs with no leading or trailing zero, one column per width in ``ID_WIDTHS``."""
    rng = RandomDraws(seed, "row_no")

    def build_id_sql(name: str, width: int) -> str:
        leading_digits = rng.between(
            f"{name} front", 10 ** (width - 2), 10 ** (width - 1) - 1
        )
        return f"string({leading_digits} * 10 + {rng.between(f'{name} end', 1, 9)}) AS {name}"

    id_exprs = (
        build_id_sql(f"col{position}", width)
        for position, width in enumerate(ID_WIDTHS, 1)
    )
    return _generate_row_numbers(spark, rows).selectExpr("row_no", *id_exprs)


def generate_accounts(
    spark: SparkSession, rows: int, today: date, seed: int
) -> DataFrame:
    """Generate customer accounts opened in the last 30 days, about half of them closed in the last five."""
    rng = RandomDraws(seed, "row_no")

    def build_recent_date_sql(name: str, max_days_ago: int) -> str:
        return f"date_sub(DATE '{today.isoformat()}', int({rng.between(name, 0, max_days_ago)}))"

    base_accounts = _generate_row_numbers(spark, rows).selectExpr(
        "row_no",
        f"string({rng.between('customer', 1_000_000, 9_999_999)}) AS customer_number",
        f"int({rng.between('status', 1, 2)}) AS status",
        f"{build_recent_date_sql('opened', 29)} AS open_date",
    )
    close_date_sql = f"IF(status = 2, greatest(open_date, {build_recent_date_sql('closed', 4)}), NULL)"
    return base_accounts.selectExpr(
        "*",
        "open_date AS create_date",
        f"{close_date_sql} AS close_date",
        f"'User' || {rng.between('creator', 0, 999)} AS create_user_id",
        f"coalesce({close_date_sql}, open_date) AS modify_date",
        f"'User' || {rng.between('modifier', 0, 999)} AS modify_user_id",
    )


def generate_requests(customers: DataFrame, seed: int) -> DataFrame:
    """Generate one request per customer row, with the customer number as ``field3``.

    Customer rows have no unique ID, so they are counted per customer number and expanded again with
    an index. This gives even exact duplicates independent random values.
    """
    rows = repeat_rows(customers.groupBy("customer_number").count(), "count", "copy")
    rng = RandomDraws(seed, "customer_number IS NULL", "customer_number", "copy")
    return rows.selectExpr(
        f"string({rng.between('field1', 100_000, 999_999)}) AS field1",
        f"string({rng.between('field2', 1_000_000, 9_999_999)}) AS field2",
        "customer_number AS field3",
        f"string({rng.between('field4', 1_000_000, 9_999_999)}) AS field4",
    )


def _generate_row_numbers(spark: SparkSession, rows: int) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK)
    return spark.range(1, rows + 1, numPartitions=num_partitions).toDF("row_no")
