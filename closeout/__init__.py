"""Bulk account closure, migration and reconciliation on Apache Spark."""

from closeout.plans.runs import CheckFailed, Run, RunResult
from closeout.sources.history import History
from closeout.sources.scratch import scratch_scope
from closeout.sources.tables import Tables
from closeout.sources.warehouse import Warehouse
from closeout.streaming.micro_batches import Stream

__all__ = [
    "CheckFailed",
    "History",
    "Run",
    "RunResult",
    "Stream",
    "Tables",
    "Warehouse",
    "scratch_scope",
]
