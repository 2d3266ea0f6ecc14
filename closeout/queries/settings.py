"""Fixed run timestamp, user and inputs that make the named queries reproducible."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from closeout.plans.runs import Run
from closeout.sources.history import History
from closeout.sources.scratch import create_temp_folder
from closeout.sources.tables import Tables
from closeout.sources.warehouse import Warehouse
from closeout.streaming.micro_batches import Stream

RUN_TIME = datetime(2024, 1, 31)
RUN_USER = "batch"
# Run metadata columns added to every log row. Their values are constant within a query.
RUN_STAMP_COLUMNS = ("run_id", "run_dt")


def read(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read the given tables from a folder, selecting only their declared columns."""
    return [Tables(spark, folder).read(name) for name in table_names]


def read_for_update(
    spark: SparkSession, folder: str, master_table: str, *table_names: str
) -> list[DataFrame]:
    """Read a master table and other inputs. The master keeps all stored columns because it will be rewritten."""
    return [
        Tables(spark, folder).read_as_stored(master_table),
        *read(spark, folder, *table_names),
    ]


def create_run(spark: SparkSession, history: History | None = None) -> Run:
    """Create a commit-enabled run in its own temporary warehouse, using the history's highest run ID plus one."""
    history = history or History()
    return Run(
        _create_temp_warehouse(spark),
        history.last_run_id + 1,
        RUN_TIME,
        RUN_USER,
        commit=True,
        history=history,
    )


def new_stream(spark: SparkSession) -> Stream:
    """Create a stream in its own temporary warehouse. It processes all available input and then stops."""
    return Stream(_create_temp_warehouse(spark), time=RUN_TIME, user=RUN_USER)


def _create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_temp_folder(spark, "warehouse"))
