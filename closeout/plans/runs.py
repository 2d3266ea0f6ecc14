"""Shared job infrastructure: run ids, preview (dry-run) mode and atomic publishing."""

import getpass
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import nullcontext
from contextvars import copy_context
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import cached_property, wraps
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from closeout.functions.sql_text import timestamp_literal
from closeout.sources.history import History
from closeout.sources.literals import create_literal_df
from closeout.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    write_table,
)
from closeout.sources.versions import has_same_rows, get_source_versions, with_version
from closeout.sources.warehouse import (
    RUN_METADATA_COLUMN,
    Event,
    Mode,
    Output,
    Warehouse,
)

MAX_CONCURRENT_WRITES = 4


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the convention used by all tables."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """Configuration for one execution of a job.

    Without ``commit`` the run is a preview: reports go to scratch space, no master is written
    and the warehouse is unchanged. Updates to an existing master must be based on its current
    version, unless ``reload`` is set to overwrite it from another source.
    The run id and audit ids must not collide with those in ``history``.
    """

    warehouse: Warehouse
    id: int
    time: datetime = field(default_factory=utc_now)
    user: str = field(default_factory=getpass.getuser)
    commit: bool = False
    reload: bool = False
    history: History = field(default_factory=History)

    def __post_init__(self):
        if self.time.tzinfo is not None:
            object.__setattr__(
                self, "time", self.time.astimezone(UTC).replace(tzinfo=None)
            )


class Cancelled(Exception):
    """Raised when a business rule cancels a job. Its logs are still published, with status FAILED."""


class CheckFailed(RuntimeError):
    """Raised when a job's output fails validation or is stale. None of that output is published."""


class Expect(NamedTuple):
    """A data quality check: a SQL aggregate over the rows being written and its expected value."""

    what: str
    measure: str
    value: int


class RunResult:
    """The final status and output tables of a run."""

    def __init__(
        self, warehouse: Warehouse, events: list[Event], previews: dict[str, DataFrame]
    ):
        self._warehouse = warehouse
        self._outputs = {
            output.table: output for event in events for output in event.outputs
        }
        self._previews = previews
        self.status = events[-1].status
        self.comments = events[-1].comments
        self.locations = {
            name: warehouse.path(output) for name, output in self._outputs.items()
        }

    @property
    def succeeded(self) -> bool:
        """Whether the run succeeded. If a business rule cancelled it, ``comments`` gives the reason."""
        return self.status == "SUCCESS"

    def table(self, name: str) -> DataFrame:
        """Return the rows this run wrote to a table or, for a previewed master, the rows it would write."""
        df = self._rows(name).drop(RUN_METADATA_COLUMN)
        output = self._outputs.get(name)
        return (
            with_version(df, output.folder)
            if output and output.mode == Mode.REPLACE
            else df
        )

    def annotated(self, name: str) -> DataFrame:
        """Return a master with the metadata columns that describe how this run affected each row."""
        return _unpack_metadata(self._rows(name))

    def _rows(self, name: str) -> DataFrame:
        if name in self._previews:
            return self._previews[name]
        return self._warehouse.load(self._outputs[name])


class Write:
    """A handle to an asynchronous write. Accessing ``rows`` or ``totals`` blocks until it completes."""

    def __init__(
        self, await_result: Callable[[], dict[str, Any]], load: Callable[[], DataFrame]
    ):
        self._finish, self._load = await_result, load

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back from storage."""
        self._finish()
        return self._load()

    @property
    def totals(self) -> dict[str, Any]:
        """The aggregate metrics observed during the write."""
        return self._finish()


class Attempt:
    """The run context passed to a job. Writes start immediately, run concurrently and are published at the end."""

    def __init__(self, run: Run, job_name: str, warehouse: Warehouse):
        self.id = run.id
        self.time = run.time
        self.user = run.user
        self.commit = run.commit
        self.warehouse = warehouse
        self.history = run.history
        self._job_name = job_name
        self._reload = run.reload
        self._threads = ThreadPoolExecutor(MAX_CONCURRENT_WRITES)
        self._unpublished: list[tuple[Output, Future]] = []
        self._events: list[Event] = []
        self._previews: dict[str, DataFrame] = {}
        self._accepted: dict[str, DataFrame] = {}
        self._log_error: Callable[[str], Any] = lambda message: None

    def append(
        self,
        table: str,
        rows: DataFrame,
        *,
        expect: Sequence[Expect] = (),
        **totals: str,
    ) -> Write:
        """Append rows to a log table, adding ``run_id`` and ``run_dt``. A ``last_id`` metric is also published."""
        log_rows = rows.selectExpr(
            "*", f"{self.id}L AS run_id", f"{timestamp_literal(self.time)} AS run_dt"
        )
        return self._write(table, Mode.APPEND, log_rows, expect, totals)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *,
        expect: Sequence[Expect] = (),
        **totals: str,
    ) -> Write:
        """Overwrite a table with ``rows``."""
        return self._write(table, Mode.REPLACE, rows, expect, totals)

    def replace_master(
        self,
        table: str,
        rows: DataFrame,
        metadata_columns: Sequence[str],
        *expect: Expect,
        source: DataFrame,
    ) -> Write:
        """Give a master new contents, made from its current version ``source``, unless this is a preview.

        The ``notes`` columns say what the run did to each row. They are kept beside the master's
        own columns, in the struct ``NOTES``, so that reporting on the run takes no second join.
        """
        packed = _pack_metadata(rows, metadata_columns)
        if not self.commit:
            self._previews[table] = packed
            return Write(dict, lambda: rows)
        self.require_current(table, source)
        master_write = self.replace(table, packed, expect=expect)
        return Write(
            lambda: master_write.totals, lambda: _unpack_metadata(master_write.rows)
        )

    def require_current(self, table: str, source: DataFrame) -> None:
        """Raise ``CheckFailed`` if ``source`` does not match the master's current version row for row.

        A stale version would silently revert later runs, and a subset would delete the remaining rows.
        """
        current = self.warehouse.newest(table)
        if not current or self._reload or self._accepted.get(table) is source:
            return
        if get_source_versions(source) != {current.folder}:
            raise CheckFailed(
                f"The given {table} is not the warehouse's current version; read that, or reload"
            )
        if not has_same_rows(source, self.warehouse.read(table)):
            raise CheckFailed(
                f"The given {table} was filtered, mixed or edited; pass it as it was read, or reload"
            )
        self._accepted[table] = source

    def read_part(
        self, table: str, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Materialize a subset of the current master, for a job that upserts rather than overwrites."""
        self._accepted[table] = materialize(
            filter_rows(self.warehouse.read(table))
        ).rows
        return self._accepted[table]

    def patch(self, table: str, rows: DataFrame, key_columns: Sequence[str]) -> Write:
        """Write an incremental patch to a streaming table (see ``streaming.state``)."""
        return self._write(table, Mode.PATCH, rows, (), {}, key_columns)

    def export(self, name: str, write: Callable[[str], None]) -> None:
        """Publish files in a custom format. ``write`` is called with the path of a new output folder."""
        output = Output(name, Mode.REPLACE, self._new_folder(name))
        self._start(output, lambda: write(self.warehouse.path(output)))

    def continue_audit(self, audit: DataFrame) -> None:
        """Use the job's ``audit`` input as the run history. It must not already contain this run id."""
        self.history = History(audit)
        self.history.require_unused(self.id)

    def log_errors_to(
        self, table: str, schema: str, build_row: Callable[[str], dict[str, Any]]
    ) -> None:
        """Register an error log: on an exception, only ``build_row(message)`` is published, appended to ``table``."""
        spark = self.warehouse.spark
        self._log_error = lambda message: self.append(
            table, create_literal_df(spark, schema, [build_row(message)])
        )

    def publish(
        self, status: str, comments: str | None = None, *, final: bool = False
    ) -> None:
        """Wait for the pending writes and publish them atomically in a single event."""
        completed_writes = [
            (output, future.result() or {}) for output, future in self._unpublished
        ]
        outputs = [
            replace(output, last_id=totals.get("last_id"))
            for output, totals in completed_writes
        ]
        if outputs:
            tables = {output.table for output in outputs}
            if conflicts := tables & self.warehouse.changed_since(self._events[0]):
                raise CheckFailed(
                    f"Another run has changed {', '.join(sorted(conflicts))} meanwhile"
                )
        now = utc_now().isoformat()
        event = Event(
            self.id, self._job_name, now, status, self.user, comments, final, outputs
        )
        self.warehouse.record(event)
        self._events.append(event)
        self._unpublished = []

    def execute(self, body: Callable[["Attempt"], None]) -> RunResult:
        """Record STARTED, run the job, and record SUCCESS or FAILED.

        Scratch tables are cleaned up when the run ends. A preview keeps them because its master is evaluated lazily.
        """
        with (
            scratch_scope(self.warehouse.spark) if self.commit else nullcontext()
        ), self._threads:
            self.publish("STARTED")
            try:
                self._decide(body)
            except Exception as error:
                self._abandon(f"{type(error).__name__}: {error}")
                raise
        return RunResult(self.warehouse, self._events, self._previews)

    def _decide(self, body: Callable[["Attempt"], None]) -> None:
        try:
            body(self)
        except Cancelled as reason:
            self.publish("FAILED", str(reason), final=True)
        else:
            self.publish("SUCCESS", final=True)

    def _abandon(self, message: str) -> None:
        wait([future for _, future in self._unpublished])
        self._unpublished = []
        # Storage can report an error for a write that succeeded. If the final event was recorded, keep its status.
        if self.warehouse.events_of(self.id)[-1].final:
            return
        self._log_error(message)
        self.publish("FAILED", message)

    def _write(
        self,
        table: str,
        mode: Mode,
        rows: DataFrame,
        expect: Sequence[Expect],
        totals: dict[str, str],
        key_columns: Sequence[str] = (),
    ) -> Write:
        output = Output(
            table, mode, self._new_folder(table), rows.schema.toDDL(), list(key_columns)
        )
        checks = {f"_check_{index}": check for index, check in enumerate(expect)}

        def write_and_validate() -> dict[str, Any]:
            check_exprs = {name: check.measure for name, check in checks.items()}
            versioned = (
                with_version(rows, output.folder) if mode == Mode.REPLACE else rows
            )
            metrics = write_table(
                versioned, self.warehouse.path(output), **totals, **check_exprs
            )
            for name, check in checks.items():
                actual = metrics[name]
                if actual != check.value:
                    raise CheckFailed(
                        f"{table}: expected {check.value} {check.what}, not {actual}"
                    )
            return metrics

        return Write(
            self._start(output, write_and_validate).result,
            lambda: self.warehouse.load(output),
        )

    def _start(self, output: Output, write: Callable[[], Any]) -> Future:
        future = self._threads.submit(
            copy_context().run, inheritable_thread_target(self.warehouse.spark)(write)
        )
        self._unpublished.append((output, future))
        return future

    def _new_folder(self, table: str) -> str:
        return f"{table}/run-{self.id}-{uuid4().hex[:12]}"


def _pack_metadata(rows: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    return rows.withColumn(RUN_METADATA_COLUMN, struct(*metadata_columns)).drop(
        *metadata_columns
    )


def _unpack_metadata(master: DataFrame) -> DataFrame:
    return master.select("*", f"{RUN_METADATA_COLUMN}.*").drop(RUN_METADATA_COLUMN)


def job(body: Callable[..., None]) -> Callable[..., RunResult]:
    """Wrap ``body(attempt, ...)`` as a job that is called as ``job(run, ...)``.

    Jobs are idempotent per run id: rerunning an id that succeeded or was cancelled returns
    the stored result and writes nothing. A run that crashed or was interrupted starts over.
    """

    @wraps(body)
    def execute(run: Run, *args: Any, **kwargs: Any) -> RunResult:
        warehouse = run.warehouse
        if not run.commit:
            warehouse = Warehouse(
                warehouse.spark, new_scratch_path(warehouse.spark, "preview")
            )
        prior_events = warehouse.events_of(run.id)
        if prior_events and prior_events[-1].job != body.__name__:
            raise ValueError(
                f"Run id {run.id} already belongs to the job {prior_events[-1].job}"
            )
        if prior_events and prior_events[-1].final:
            return RunResult(warehouse, prior_events, {})
        if not prior_events:
            run.history.require_unused(run.id)
        attempt = Attempt(run, body.__name__, warehouse)
        return attempt.execute(lambda attempt: body(attempt, *args, **kwargs))

    execute.is_job = True
    return execute
