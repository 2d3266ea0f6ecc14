"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
Spark accurate size statistics for planning the next join. It is deleted when its enclosing
``scratch_scope`` exits (e.g. after a run or micro-batch), or on application exit if there is none.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from closeout.sources.folders import Folder

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


class MaterializedTable(NamedTuple):
    """A DataFrame read back from storage, and the metrics observed while writing it."""

    rows: DataFrame
    totals: dict[str, Any]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path, not used before, inside ``spark.checkpoint.dir``, or else in Spark's SQL warehouse."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:") and not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
    return f"{root.rstrip('/')}/closeout-{context.applicationId}/{prefix}-{uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that is deleted recursively on application exit."""
    folder = Folder(spark, new_scratch_path(spark, prefix))
    folder.make()
    folder.discard_on_exit()
    return folder.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables this thread materializes inside the block when it exits, even on error.

    DataFrames derived from them must be written or collected before then. Scopes can be nested.
    """
    folder = Folder(spark, new_scratch_path(spark, "scope"))
    with folder.for_a_while():
        token = _scope_folder.set(folder.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def write_table(rows: DataFrame, path: str, **totals: str) -> dict[str, Any]:
    """Write ``rows`` to a new folder and return the SQL aggregates in ``totals``, computed in the same pass."""
    observation = Observation()
    metric_exprs = [
        expr(f"{expression} AS {name}") for name, expression in totals.items()
    ]
    observed_df = rows.observe(observation, *metric_exprs) if metric_exprs else rows
    observed_df.write.mode("errorifexists").parquet(path)
    return observation.get if metric_exprs else {}


def materialize(rows: DataFrame, **totals: str) -> MaterializedTable:
    """Evaluate ``rows`` once by writing them to a new scratch table and reading it back."""
    spark = rows.sparkSession
    scope_path = _scope_folder.get()
    path = (
        f"{scope_path}/table-{uuid4().hex}"
        if scope_path
        else new_scratch_path(spark, "table")
    )
    metrics = write_table(rows, path, **totals)
    if not scope_path:
        Folder(spark, path).discard_on_exit()
    return MaterializedTable(spark.read.schema(rows.schema).parquet(path), metrics)
