"""The warehouse folder that jobs publish to.

Plain Parquet supports neither updates nor transactions, so a run writes each output to a new folder,
``<table>/run-<id>-<suffix>``, and then commits by recording one event that lists those folders. Readers
see only committed folders. A run's outputs therefore appear atomically, an interrupted run leaves
nothing visible, and nothing is ever overwritten. Runs that modify the same table must run serially:
a run that detects a conflicting commit fails instead of causing a lost update.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from enum import StrEnum
from functools import lru_cache
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from closeout.operators.joins import sparse_join
from closeout.sources.folders import Folder
from closeout.sources.schemas import SCHEMAS
from closeout.sources.versions import with_version

# Struct column recording what a run did to each row of a master table. Dropped on read.
RUN_METADATA_COLUMN = "_run_notes"
# Maximum number of events cached in memory. Events are immutable, so caching is safe.
EVENT_CACHE_SIZE = 2**14


class Mode(StrEnum):
    """How a run's output combines with earlier outputs of the same table.

    Only streams write patches. A patch contains all rows upserted since the table was last replaced.
    """

    APPEND = "append"
    REPLACE = "replace"
    PATCH = "patch"


@dataclass(frozen=True)
class Output:
    """A folder written by a run. The folder name also identifies the table version.

    File exports are not tables and have no schema. For logs with sequential row ids, ``last_id`` is
    the high-water mark, even if this folder is empty.
    """

    table: str
    mode: Mode
    folder: str
    schema: str | None = None
    key: list[str] = field(default_factory=list)
    last_id: int | None = None


@dataclass(frozen=True)
class Event:
    """A run lifecycle event. A run id with a ``final`` event is never executed again."""

    run_id: int
    job: str
    event_dt: str
    status: str
    run_user: str
    comments: str | None
    final: bool
    outputs: list[Output]


class Warehouse:
    """Reads the tables published under ``root`` and records run events."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._journal = Folder(spark, f"{self.root}/run_events")
        self._event = lru_cache(EVENT_CACHE_SIZE)(self._read_event)

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table or log, tagged with its version (see ``versions``)."""
        outputs = self.current_outputs(table)
        if not outputs:
            raise LookupError(f"No run has published {table} in {self.root}")
        if outputs[0].mode == Mode.PATCH:
            df = apply_upserts(
                self.load(outputs[-1]).drop(RUN_METADATA_COLUMN),
                self.load(outputs[0]),
                outputs[0].key,
            )
        else:
            df = self.load(*outputs).drop(RUN_METADATA_COLUMN)
        return with_version(df, outputs[0].folder)

    def has(self, table: str) -> bool:
        """Return whether any run has published the table."""
        return self.newest(table) is not None

    def newest(self, table: str) -> Output | None:
        """Return the latest published output of a table, or None if it has none."""
        return next(self.outputs(table), None)

    def events(self) -> DataFrame:
        """Return all run events, with the ``run_events`` schema plus the job name."""
        reader = self.spark.read.schema(f"{SCHEMAS['run_events']}, job string")
        return reader.json([self._journal.path] if self._journal.exists() else [])

    def outputs(self, table: str) -> Iterator[Output]:
        """Iterate over all published outputs of a table, newest first. Events are read lazily."""
        return (
            output
            for event in self._events()
            for output in event.outputs
            if output.table == table
        )

    def current_outputs(self, table: str) -> list[Output]:
        """Return a table's outputs, newest first, through its last replacement. Older outputs are obsolete."""
        active_outputs = []
        for output in self.outputs(table):
            active_outputs.append(output)
            if output.mode == Mode.REPLACE:
                break
        return active_outputs

    def load(self, *outputs: Output) -> DataFrame:
        """Read the given outputs of one table, using the schema of the first."""
        return self.spark.read.schema(outputs[0].schema).parquet(
            *map(self.path, outputs)
        )

    def path(self, output: Output) -> str:
        """Return the full path of an output."""
        return f"{self.root}/{output.folder}"

    def events_of(self, run_id: int) -> list[Event]:
        """Return a run's events, oldest first, or an empty list if the run id is unused."""
        return list(self._events(f"*.run-{run_id}.json"))[::-1]

    def first_run_id(self) -> int | None:
        """Return the id of the warehouse's first run, or None if there are no runs."""
        return next((event.run_id for event in self._events(f"{1:012d}.*.json")), None)

    def changed_since(self, event: Event) -> set[str]:
        """Return the tables published by other runs since ``event``, excluding append-only logs."""
        later_events = takewhile(lambda other: other != event, self._events())
        outputs = (
            output
            for other in later_events
            if other.run_id != event.run_id
            for output in other.outputs
        )
        return {output.table for output in outputs if output.mode != Mode.APPEND}

    def record(self, event: Event) -> None:
        """Append an event to the journal, publishing the outputs it lists."""
        latest_file = next(self._journal.names_descending("*.json"), "0")
        sequence_number = int(latest_file.partition(".")[0]) + 1
        self._journal.create(
            f"{sequence_number:012d}.run-{event.run_id}.json", json.dumps(asdict(event))
        )

    def _events(self, pattern: str = "*.json") -> Iterator[Event]:
        """Iterate over the events whose file names match ``pattern``, newest first."""
        return map(self._event, self._journal.names_descending(pattern))

    def _read_event(self, file_name: str) -> Event:
        fields = json.loads(self._journal.read(file_name))
        return Event(
            **fields | {"outputs": [Output(**item) for item in fields["outputs"]]}
        )


def apply_upserts(
    base_df: DataFrame, updates_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``base_df``, using null-safe matching on ``key_columns``."""
    composite_key = struct(*key_columns).alias("_key")
    unmatched_df = sparse_join(
        base_df.select("*", composite_key),
        updates_df.select(composite_key),
        "_key",
        "left_anti",
    )
    return unmatched_df.drop("_key").unionByName(updates_df)
