"""Approximate data profiling. Each function scans its table once and shuffles only fixed-size sketches."""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit

from closeout.functions.sql_text import quoted, text
from closeout.operators.groups import ACCT_NUMBER_COL

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% tolerance exceeds six standard errors.
HLL_BITS = 14
MERGE_TASKS = 256


def column_cardinality(rows: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    partial_aggs, column_stats = [], []
    for index, name in enumerate(rows.columns):
        partial_aggs += [
            f"count({quoted(name)}) AS n{index}",
            f"{_hll_sketch_sql(quoted(name))} AS s{index}",
        ]
        count_sql = f"coalesce(sum(n{index}), 0)"
        column_stats.append(
            f"""struct({text(name)} AS column_name, {count_sql} AS non_null_count,
                least(hll_sketch_estimate(hll_union_agg(s{index})), {count_sql}) AS approx_distinct)"""
        )
    sketches = _group_by_partition_bucket(rows).agg(*map(expr, partial_aggs))
    return sketches.selectExpr(
        f"array({', '.join(column_stats)}) AS entries"
    ).selectExpr("inline(entries)")


def heavy_groups(accounts: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the most frequent account numbers (heavy hitters), ignoring nulls.

    The result includes every account number with at least ``share`` of the rows, and none with less than
    half of that. A frequent-items sketch tracking ``20 / share`` items has an error of at most
    ``share / 7``, so a threshold of ``0.75 * share`` satisfies both bounds.
    """
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    sketches = _group_by_partition_bucket(
        accounts.filter(f"{ACCT_NUMBER_COL} IS NOT NULL")
    ).agg(
        expr(
            f"approx_top_k_accumulate({ACCT_NUMBER_COL}, {max_items_tracked}) AS sketch"
        ),
        expr("count(*) AS n"),
    )
    # Group by a constant so that an empty table, which has no sketches to combine, returns no rows.
    merged = sketches.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
        ),
        expr("sum(n) AS total_rows"),
    )
    estimates = merged.selectExpr(
        f"inline(top) AS ({ACCT_NUMBER_COL}, approx_rows)", "total_rows"
    )
    return estimates.filter(f"approx_rows >= {0.75 * share}D * total_rows")


def audited_accounts(audit: DataFrame) -> DataFrame:
    """Count audit rows and approximate distinct account numbers at the DAY, MONTH and TOTAL levels."""
    daily_sketches = audit.groupBy(expr("CAST(run_dt AS DATE) AS day")).agg(
        expr("count(*) AS n"), expr(f"{_hll_sketch_sql(ACCT_NUMBER_COL)} AS sketch")
    )
    agg_exprs = (
        "coalesce(sum(n), 0) AS audit_rows",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_numbers",
    )
    periods = daily_sketches.selectExpr(
        "stack(2, 'DAY', day, 'MONTH', trunc(day, 'month')) AS (level, period_start)",
        "n",
        "sketch",
    )
    by_period = periods.groupBy("level", "period_start").agg(*map(expr, agg_exprs))
    return by_period.unionByName(
        daily_sketches.selectExpr("'TOTAL' AS level", *agg_exprs),
        allowMissingColumns=True,
    )


def _hll_sketch_sql(column: str) -> str:
    # Hash first to support every data type and to count empty strings, which the sketch would ignore.
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {HLL_BITS})"


def _group_by_partition_bucket(rows: DataFrame) -> GroupedData:
    """Bucket input partitions so the final task merges a few hundred sketches instead of one per partition."""
    return rows.groupBy(expr(f"pmod(spark_partition_id(), {MERGE_TASKS}) AS _slice"))
