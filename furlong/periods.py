"""Date ranges for training and evaluation."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 3


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before it starts on {self.start}"
            )

    def contains(self, column: str = "race_date") -> Column:
        """Return a predicate for whether the date in ``column`` falls within the period."""
        day = F.col(column)
        return (day >= F.lit(self.start)) & (day < F.lit(self.end))

    def cuts(self, num_folds: int = FOLDS) -> list[date]:
        """Return cutoff dates that split the period into ``num_folds + 1`` whole-day intervals."""
        interval_days = (self.end - self.start).days // (num_folds + 1)
        return [
            self.start + timedelta(days=interval_days * fold)
            for fold in range(1, num_folds + 1)
        ]


TRAINING = Period(date(2019, 1, 6), date(2021, 12, 31))
HELD_OUT = Period(date(2022, 1, 1), date(2022, 12, 31))
