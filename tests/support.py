"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Callable
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from closeout.operators import joins
from closeout.sources.schemas import SCHEMAS
from closeout.sources.scratch import new_scratch_path

NOW = datetime(2024, 1, 31)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is DDL or a table name; missing values are null."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from a schema and rows in the format accepted by ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(directory: Path, **tables: list) -> Path:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return directory


def make_group_rows(**groups: str) -> list[tuple]:
    """Build account rows from shorthand such as ``A="M+ S-"``, with sequential IDs starting at 1.

    Account types are M (main), S (sub) and X (other). Statuses are + (active), - (closed) and ? (null).
    """
    types = {"M": 1, "S": 2, "X": 3}
    statuses = {"+": "ACTIVE", "-": "CLOSED", "?": None}
    members = [
        (acct_number, code)
        for acct_number, spec in groups.items()
        for code in spec.split()
    ]
    return [
        (acct_id, acct_number, types[code[0]], statuses[code[1]])
        for acct_id, (acct_number, code) in enumerate(members, 1)
    ]


def master(spark: SparkSession, **groups: str) -> DataFrame:
    """Build an account master DataFrame from ``make_group_rows`` shorthand."""
    return make_df(spark, "accounts", make_group_rows(**groups))


def make_requests_df(spark: SparkSession, *acct_numbers: str | None) -> DataFrame:
    """Build main and sub-account close requests for each account number."""
    return make_df(
        spark,
        "close_requests",
        [
            (acct_number, acct_type, None, 1)
            for acct_number in acct_numbers
            for acct_type in (1, 2)
        ],
    )


def collect_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, selecting the given columns (all by default)."""
    data = data.select(list(columns)) if columns else data
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def values(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect a column as a list, sorted by ``order_by`` (the column itself by default)."""
    return [row[0] for row in df.orderBy(order_by or column).select(column).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_newly_closed_ids(accounts_df: DataFrame) -> list[int]:
    """Return the IDs of accounts closed since ``master`` built the test data."""
    return values(accounts_df.filter("closed_dt IS NOT NULL"), "acct_id")


def list_scratch_entries(spark: SparkSession) -> set[Path]:
    """Return the paths in the application's scratch directory."""
    return set(Path(new_scratch_path(spark, "probe")).parent.glob("*"))


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by an action, including those from a run's worker threads."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count records written by shuffles that include ``column``. AQE must be disabled."""
    df.toArrow()
    count = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            count += node.metrics().apply("shuffleRecordsWritten").value()
        nodes.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return count


def query_duckdb(directory: Path, sql: str) -> pa.Table:
    """Register the Parquet tables in ``directory`` as DuckDB views and return the query result."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(str(directory / f"{name}.parquet")).create_view(name)
        return conn.sql(sql).to_arrow_table()


@contextmanager
def settings(spark: SparkSession, options: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def large_scale_joins(spark: SparkSession):
    """Exercise large-table join paths on small inputs by disabling auto-broadcast and salting many keys."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, options), patch.multiple(
        joins, SAMPLE_FRACTION=1.0, MIN_HOT_ROWS=1, SALTS_PER_PARTITION=1
    ):
        yield
