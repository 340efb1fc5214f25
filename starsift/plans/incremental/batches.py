"""Exactly-once application of numbered batches to stored state."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.sources.tables import list_batch_numbers
from starsift.sources.versioned import AppendTable
from starsift.sources.workspace import scratch_scope


class BatchConsumer(ABC):
    """Base class for state that spans several tables and is updated one batch at a time.

    `_apply` commits to each table under the batch's label, and to `progress` last. It computes
    each commit from tables it has not yet modified. A retry after a failure therefore skips the
    completed commits and reaches the same state.
    """

    progress: AppendTable
    needs_order = True

    def catch_up(self, df: DataFrame) -> list[int]:
        """Apply the pending batches in `df`, oldest first, and return their batch numbers."""
        applied = self.applied_batches()
        pending = [
            batch_no for batch_no in list_batch_numbers(df) if batch_no not in applied
        ]
        if self.needs_order and pending and applied and pending[0] < max(applied):
            raise ValueError(
                f"batch {pending[0]} comes too late: {max(applied)} is applied already"
            )
        for batch_no in pending:
            with scratch_scope(df.sparkSession):
                self._apply(
                    df.filter(F.col("batch_no") == batch_no), f"batch{batch_no}"
                )
        return pending

    def applied_batches(self) -> set[int]:
        """Return the numbers of the fully applied batches."""
        labels = self.progress.labels()
        return {
            int(label.removeprefix("batch"))
            for label in labels
            if label.startswith("batch")
        }

    @abstractmethod
    def _apply(self, batch: DataFrame, label: str) -> None:
        """Commit the changes from one batch."""
