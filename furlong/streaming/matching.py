"""Incremental join of streaming race starts with horse and jockey snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions.racing import grade_digit
from furlong.operators.extract import as_results, is_valid_snapshot
from furlong.operators.groups import union_with_label
from furlong.operators.joins import Lookup, join_lookups
from furlong.sources.store import Store
from furlong.streaming.changelog import WEEKS_PER_PART, ChangeLog, PartitionedLog
from furlong.streaming.job import StreamingJob

# Columns from each of the three join inputs, in addition to the week ("round").
COLUMNS_BY_SIDE = {
    "start": ("id", "race_date", "horse", "jockey"),
    "horse": ("horse", "horse_snapshot_id", "horse_grade", "total_horse_appearances"),
    "jockey": (
        "jockey",
        "jockey_snapshot_id",
        "jockey_weight",
        "total_jockey_appearances",
    ),
}

MATCH_COLUMNS = (
    "id",
    "horse_snapshot_id",
    "jockey_snapshot_id",
    "round",
    "race_date",
    "horse_grade",
    "jockey_weight",
    "total_horse_appearances",
    "total_jockey_appearances",
)


def union_matcher_inputs(
    starts: DataFrame, horses: DataFrame, jockeys: DataFrame
) -> DataFrame:
    """Union starts and valid snapshots into a single input stream for ``SnapshotMatcher``."""

    def select_valid(kind: str, snapshots: DataFrame, attribute: Column) -> DataFrame:
        columns = ["round", "name", "id", attribute, "total_appearances"]
        return (
            snapshots.filter(is_valid_snapshot(kind))
            .select(*columns)
            .toDF("round", *COLUMNS_BY_SIDE[kind])
        )

    sides = {
        "start": as_results(starts).select("round", *COLUMNS_BY_SIDE["start"]),
        "horse": select_valid("horse", horses, grade_digit(F.col("grade"))),
        "jockey": select_valid("jockey", jockeys, F.col("weight_1")),
    }
    return union_with_label(sides, "side")


class SnapshotMatcher(StreamingJob):
    """Emits each match once, in the batch where the last of its three input rows arrives.

    Rows can never be evicted because a matching row may arrive arbitrarily late, so join state is
    kept in a table instead of the state store. Each batch reads only the partitions for the weeks
    it affects and, unlike a stream-stream join, can salt skewed join keys.
    """

    name = "snapshot_matcher"

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self._matches = ChangeLog(store, "snapshot_matches")
        self._candidates = None

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._candidates is None:
            partition_key = F.floor(F.col("round") / WEEKS_PER_PART)
            self._candidates = PartitionedLog(
                self.store, "match_candidates", batch.schema, partition_key
            )
        new_rows = self._candidates.commit(batch, batch_id)
        candidates = self._candidates.read_parts(self._candidates.parts_of(new_rows))
        sides = {
            side: candidates.filter(F.col("side") == side).select(
                "round", *columns, F.col("batch").alias(f"{side}_batch")
            )
            for side, columns in COLUMNS_BY_SIDE.items()
        }
        lookups = [
            Lookup(sides[kind], [kind, "round"], "inner", row_id=f"{kind}_snapshot_id")
            for kind in ("horse", "jockey")
        ]
        latest_batch = F.greatest(*[f"{side}_batch" for side in COLUMNS_BY_SIDE])
        new_matches = join_lookups(sides["start"], lookups).filter(
            latest_batch == batch_id
        )
        self._matches.commit(new_matches.select(*MATCH_COLUMNS), batch_id)

    def read(self) -> DataFrame:
        """Return all matches committed so far."""
        return self._matches.read().drop("batch")
