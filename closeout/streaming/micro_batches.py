"""Run a job once per micro-batch.

Each micro-batch is a run whose id is derived from the batch id. Spark replays a batch with the same id
after a restart, and a run id publishes only once, which gives exactly-once semantics.
"""

import getpass
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closeout.plans.runs import Run, RunResult, utc_now
from closeout.sources.history import History
from closeout.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Stream:
    """Configuration for a streaming job. Restart with the same warehouse to resume.

    The warehouse must be dedicated to this stream; it also holds the checkpoint. Without a trigger
    ``interval``, such as ``"1 minute"``, the stream processes the available data and stops. Without a
    ``time``, each micro-batch uses the current time. Run ids start at ``first_run_id``, which must stay
    the same across restarts, and must not collide with the run ids in ``history``.
    """

    warehouse: Warehouse
    interval: str | None = None
    time: datetime | None = None
    user: str = field(default_factory=getpass.getuser)
    first_run_id: int = 0
    history: History = field(default_factory=History)

    def start(
        self, source_df: DataFrame, job: Callable[..., RunResult], *args: Any
    ) -> StreamingQuery:
        """Start a query that calls ``job(run, batch_df, *args)`` with each micro-batch's new or updated rows."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            run_id = self.first_run_id + batch_id
            run_time = self.time or utc_now()
            is_replay = any(event.final for event in self.warehouse.events_of(run_id))
            job(
                Run(
                    self.warehouse,
                    run_id,
                    run_time,
                    self.user,
                    commit=True,
                    history=self.history,
                ),
                batch_df,
                *args,
            )
            if is_replay:
                # The job skipped this already published batch, but Spark's state store must still advance.
                batch_df.write.format("noop").mode("append").save()

        if self.warehouse.first_run_id() not in (None, self.first_run_id):
            raise ValueError(
                f"This warehouse's run ids count from {self.warehouse.first_run_id()}"
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            source_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.warehouse.root}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
