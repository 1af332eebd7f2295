"""Row count metrics collected during a write, so that auditing a load needs no second pass."""

from collections.abc import Iterable
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class RowCounts:
    """Counts the rows that match each named condition during a single write."""

    def __init__(self, **conditions: Column) -> None:
        self._metrics = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self._observation = Observation()

    @classmethod
    def by_reason(cls, reasons: Iterable[str]) -> Self:
        """Create a counter for each given value of the ``reason`` column."""
        return cls(**{reason: F.col("reason") == reason for reason in reasons})

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach the metrics to ``rows``. No shuffle may follow, or stage retries double-count."""
        return rows.observe(self._observation, *self._metrics)

    def get(self) -> dict[str, int]:
        """Return the counts, blocking until the rows have been written."""
        return self._observation.get
