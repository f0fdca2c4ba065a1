"""Fault injection for verifying that streaming jobs recover from failures around batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rillway.sinks.append_table import Batch
from rillway.streaming.runner import BatchHandler


class InjectedFailure(RuntimeError):
    """A failure raised intentionally by a :class:`FaultInjector`."""


class FaultInjector:
    """Fails each listed batch once, either just before its write or between the write and the batch commit."""

    def __init__(
        self, before_write: Iterable[int] = (), after_write: Iterable[int] = ()
    ):
        self._pending = {("before", n) for n in before_write} | {
            ("after", n) for n in after_write
        }
        self.crashes: list[tuple[str, int]] = []

    def sabotage(self, handler: BatchHandler) -> BatchHandler:
        """Wrap ``handler`` to inject the scheduled failures before and after it runs."""

        def wrapper(batch_df: DataFrame, batch: Batch) -> None:
            self._crash_if_due("before", batch.batch_id)
            handler(batch_df, batch)
            self._crash_if_due("after", batch.batch_id)

        return wrapper

    def outlast(self, start_job: Callable[[], StreamingQuery]) -> StreamingQuery:
        """Start a job, restart it only after injected failures, and return the query once it has caught up."""
        while True:
            prev_crash_count = len(self.crashes)
            query = start_job()
            try:
                query.processAllAvailable()
                return query
            except StreamingQueryException:
                query.stop()
                if len(self.crashes) == prev_crash_count:
                    raise

    def _crash_if_due(self, phase: str, batch_id: int) -> None:
        if (phase, batch_id) in self._pending:
            self._pending.remove((phase, batch_id))
            self.crashes.append((phase, batch_id))
            raise InjectedFailure(
                f"planned crash {phase} the write of batch {batch_id}"
            )
