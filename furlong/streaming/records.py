"""Incremental lifetime records and recent form, with support for out-of-order starts."""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions.dates import week_round
from furlong.functions.numeric import safe_divide
from furlong.operators.extract import as_results
from furlong.operators.groups import (
    collect_distinct_periods,
    latest_per_key,
    union_tables,
)
from furlong.operators.history import (
    COUNTS,
    ENTITY,
    ENTITY_DAY,
    FORM_DAYS,
    FORM_SUMS,
    entity_daily_counts,
    form_rates,
)
from furlong.operators.merge import START_KEY, with_start_key
from furlong.schemas import BIGINT, DATE, NAME_COLUMNS, STRING, schema
from furlong.session import checkpoint, create_local_df
from furlong.sources.formats import read_files
from furlong.sources.store import Store
from furlong.streaming.changelog import WEEKS_PER_PART, PartitionedLog
from furlong.streaming.job import StreamingJob

# Number of hash buckets for entity records. Must not change once a job has written state.
RECORD_BUCKETS = 32

# Write a full snapshot every N batches to bound how much history a reader must scan.
SNAPSHOT_EVERY = 16

RECORDS = schema(
    kind=STRING, name=STRING, **dict.fromkeys(COUNTS, BIGINT), race_date=DATE
)


def _net_daily_counts(entries: DataFrame) -> DataFrame:
    return entity_daily_counts(as_results(entries), F.col("sign")).drop("id")


def _entries(batch: DataFrame, *existing: DataFrame) -> DataFrame:
    """Build journal entries that add new start versions and retract superseded ``existing`` ones."""
    version = F.struct("id", "goal_number", *NAME_COLUMNS.values())
    return (
        with_start_key(
            union_tables([batch.withColumn("arrived", F.lit(True)), *existing])
        )
        .groupBy(*START_KEY)
        .agg(
            F.max(F.when(F.isnull("arrived"), version)).alias("old"),
            F.max(version).alias("new"),
        )
        .filter(~F.col("new.id").eqNullSafe(F.col("old.id")))
        .selectExpr(*START_KEY, "stack(2, 1, new, -1, old) AS (sign, version)")
        .filter(F.isnotnull("version"))
        .select(*START_KEY, "version.*", "sign")
    )


def _with_last_race_dates(
    records: DataFrame, journal: PartitionedLog
) -> Iterator[DataFrame]:
    """Yield records with their last race dates, scanning the journal backwards only as needed."""
    partitions, step = journal.parts(), 1
    while partitions and not records.isEmpty():
        daily_counts = _net_daily_counts(journal.read_parts(partitions[-step:])).filter(
            F.col("run") > 0
        )
        last_dates = daily_counts.groupBy(*ENTITY).agg(
            F.max("race_date").alias("race_date")
        )
        records = checkpoint(
            records.drop("race_date").join(last_dates, list(ENTITY), "left")
        )
        yield records.filter(F.isnotnull("race_date"))
        records = records.filter(F.isnull("race_date"))
        partitions = partitions[:-step]
        step = 8 * step


class EntityRecords(StreamingJob):
    """Maintains each entity's lifetime record, deduplicating reloaded starts.

    A journal logs each version of a start when it becomes current (``sign`` 1) and retracts it
    when it is superseded (``sign`` -1). Each batch reads the journal partitions for the weeks of
    its starts and writes records only for the affected entities, apart from periodic snapshots.
    """

    name = "entity_records"

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        bucket = F.pmod(F.xxhash64(*ENTITY), F.lit(RECORD_BUCKETS))
        self._records = PartitionedLog(store, self.name, RECORDS, bucket, merging=False)
        self._journal = None

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._journal is None:
            partition_key = F.floor(week_round(F.col("current_day")) / WEEKS_PER_PART)
            journal_schema = _entries(batch).schema
            self._journal = PartitionedLog(
                self.store, "start_journal", journal_schema, partition_key
            )
        journal = self._journal
        existing = journal.read_parts(journal.parts_of(batch), before=batch_id)
        deltas = checkpoint(
            _net_daily_counts(journal.commit(_entries(batch, existing), batch_id))
        )
        if batch_id % SNAPSHOT_EVERY:
            bucket_records = self._records_after(
                batch_id - 1, self._records.parts_of(deltas)
            )
            previous_records = bucket_records.join(deltas, list(ENTITY), "semi")
        else:
            previous_records = self._records_after(batch_id - 1)
        race_date = F.col("race_date")
        records = checkpoint(
            union_tables([previous_records, deltas])
            .groupBy(*ENTITY)
            .agg(
                *[F.sum(name).alias(name) for name in COUNTS],
                F.max(F.when(F.col("run") > 0, race_date)).alias("race_date"),
                F.max(F.when(F.col("run") < 0, race_date)).alias("last_loss"),
            )
        )
        # A name correction can retract every start on an entity's last race date. The totals
        # cannot reveal this, so look that date up in the journal.
        needs_lookup = (F.col("run") > 0) & race_date.eqNullSafe(F.col("last_loss"))
        resolved = [
            records.filter(~needs_lookup),
            *_with_last_race_dates(records.filter(needs_lookup), journal),
        ]
        self._records.commit(union_tables(resolved).select(*RECORDS.names), batch_id)

    def _records_after(
        self, batch_id: int, buckets: Collection[int] = range(RECORD_BUCKETS)
    ) -> DataFrame:
        snapshot_batch_id = batch_id - batch_id % SNAPSHOT_EVERY
        versions = self._records.read_parts(
            buckets, snapshot_batch_id, before=batch_id + 1
        )
        return latest_per_key(versions, ENTITY, ["batch"])

    def read(self) -> DataFrame:
        """Return the lifetime record of each entity with at least one counted start."""
        records = self._records_after(self._records.last_batch() or 0)
        return records.filter(F.col("run") > 0).select(
            *ENTITY,
            F.col("run").alias("runs"),
            "cnt",
            "win_cnt",
            "place_cnt",
            safe_divide("win_cnt", "cnt").alias("win_rate"),
            safe_divide("place_cnt", "cnt").alias("place_rate"),
            F.col("race_date").alias("last_day"),
        )


class RecentForm(StreamingJob):
    """Maintains each entity's form over a sliding window of the latest race days.

    The state table holds only the daily entity counts within the window, so it does not grow with
    the stream. A watermark would not work because the window spans race days, not elapsed time.
    """

    name = "recent_form"
    _STATE = "recent_form_state"

    def __init__(self, store: Store, days: int = FORM_DAYS) -> None:
        super().__init__(store)
        self.days = days

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        results = as_results(batch)
        state = self._state_before(batch_id)
        race_dates = union_tables(df.select("race_date") for df in [results, *state])
        window_dates = collect_distinct_periods(race_dates, "race_date")[-self.days :]
        in_window = F.col("race_date").isin(window_dates)
        # Null-entity placeholders keep a date in the window even if none of its starts has a name.
        placeholders = create_local_df(
            self.store.spark, zip(window_dates), schema(race_date=DATE)
        )
        daily_counts = (
            union_tables([entity_daily_counts(results), *state, placeholders])
            .filter(in_window)
            .groupBy(*ENTITY_DAY)
            .agg(
                *[F.sum(count_col).alias(count_col) for count_col in FORM_SUMS.values()]
            )
        )
        form = (
            self.store.write(self._STATE, daily_counts, number=batch_id)
            .filter(F.isnotnull("kind"))
            .groupBy(*ENTITY)
            .agg(
                F.lit(min(window_dates, default=None))
                .cast("date")
                .alias("window_start"),
                F.lit(max(window_dates, default=None)).cast("date").alias("window_end"),
                *[
                    F.sum(count_col).alias(name)
                    for name, count_col in FORM_SUMS.items()
                ],
            )
        )
        self.store.write(self.name, form.withColumns(form_rates()), number=batch_id)

    def _state_before(self, batch_id: int) -> list[DataFrame]:
        """Return the previous batch's state as a one-element list, or an empty list if none."""
        for version in self.store.versions(self._STATE):
            if version.number < batch_id:
                return [read_files(self.store.spark, version.path, version.file_format)]
        return []

    def read(self) -> DataFrame:
        """Return the recent form of each entity with a start in the window."""
        return self.store.read(self.name)
