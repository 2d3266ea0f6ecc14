"""Logs that predate a warehouse, used to continue their ID sequences without collisions."""

from functools import cached_property

from pyspark.sql import DataFrame


class History:
    """Historical ``close_audit`` and ``run_events`` rows. Both are optional."""

    def __init__(self, audit: DataFrame | None = None, events: DataFrame | None = None):
        self._audit = audit
        self._logs = [log for log in (audit, events) if log is not None]

    @cached_property
    def last_audit_id(self) -> int:
        """The highest audit ID, or 0 if there is none."""
        return 0 if self._audit is None else _get_max_value(self._audit, "audit_id")

    @cached_property
    def last_run_id(self) -> int:
        """The highest run ID, or 0 if there is none. All higher IDs are unused."""
        return max((_get_max_value(log, "run_id") for log in self._logs), default=0)

    def require_unused(self, run_id: int) -> None:
        """Reject a reused run ID, since a new SUCCESS event would commit the earlier run's unfinished changes."""
        if run_id <= self.last_run_id and not all(
            log.filter(f"run_id = {run_id}").isEmpty() for log in self._logs
        ):
            raise ValueError(
                f"The history already has a run {run_id}; choose a new run id"
            )


def _get_max_value(df: DataFrame, column: str) -> int:
    return df.selectExpr(f"coalesce(max({column}), 0)").first()[0]
