"""Jobs that replay stored tables through the streaming jobs and return their output tables.

When restarted on the same ``output_dir``, a job resumes where it stopped and processes any new
files in its input tables. To consume a live source, pass its stream to the ``start`` method of the
corresponding class in ``furlong.streaming``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from furlong.operators.groups import union_tables
from furlong.operators.race_reports import START_VALUES
from furlong.schemas import COUNTERS, KINDS
from furlong.session import run_concurrently
from furlong.sources.model_store import ModelStore
from furlong.sources.store import Store
from furlong.streaming.job import REPLAY_BATCHES, StreamingJob, replay
from furlong.streaming.loads import RaceLoader, RosterLoader
from furlong.streaming.matching import SnapshotMatcher, union_matcher_inputs
from furlong.streaming.picks import WinnerPicks
from furlong.streaming.records import EntityRecords, RecentForm

ROSTER_COLUMNS = (
    "kind",
    "meet",
    "current_day",
    "line_number",
    "report_id",
    "round",
    "name",
    "birth_date",
    *COUNTERS,
    "birth_place",
    "gender",
    "grade",
    "age_day",
    "rating",
    "age",
    "debut_date",
    "carrer_day",
    "weight_1",
    "weight_2",
)


def _replay_into_job(
    job: StreamingJob, source: Store, table: str, batches: int
) -> None:
    job.catch_up(replay(source, table, job.store, batches))


def stream_race_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Load race reports as they arrive; a newer download replaces all starts from the same file."""
    job = RaceLoader(Store(spark, output_dir))
    _replay_into_job(job, Store(spark, data_dir), "race_reports", batches)
    return job.read("live_race_starts").select(
        "meet", "block", "report_id", *START_VALUES
    )


def stream_roster_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Route rosters into the three snapshot tables as they arrive, and return the tables' union."""
    job = RosterLoader(Store(spark, output_dir))
    _replay_into_job(job, Store(spark, data_dir), "roster_reports", batches)
    return union_tables(job.read(f"live_{kind}_snapshots") for kind in KINDS).select(
        *ROSTER_COLUMNS
    )


def stream_snapshot_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Emit each start once valid horse and jockey snapshots for its week have arrived."""
    source = Store(spark, data_dir)
    job = SnapshotMatcher(Store(spark, output_dir))
    tables = ("race_starts", "horse_snapshots", "jockey_snapshots")
    replays = [partial(replay, source, table, job.store, batches) for table in tables]
    job.catch_up(union_matcher_inputs(*run_concurrently(spark, replays)))
    return job.read()


def stream_entity_record(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain each entity's lifetime record, deduplicating reloaded starts."""
    job = EntityRecords(Store(spark, output_dir))
    _replay_into_job(job, Store(spark, data_dir), "race_starts", batches)
    return job.read()


def stream_recent_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain each entity's form over a rolling window of ten race days, evicting older days."""
    job = RecentForm(Store(spark, output_dir))
    _replay_into_job(job, Store(spark, data_dir), "race_starts", batches)
    return job.read()


def stream_winner_picks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Score incoming starts with the saved final models and maintain one pick per race."""
    source = Store(spark, data_dir)
    job = WinnerPicks(Store(spark, output_dir), ModelStore(source).load_start_models())
    _replay_into_job(job, source, "race_starts", batches)
    return job.read()
