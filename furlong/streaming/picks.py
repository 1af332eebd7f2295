"""Streaming job that maintains the predicted winner of each race."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions.racing import target
from furlong.modelling.scoring import with_ensemble_predictions
from furlong.modelling.trees import Model
from furlong.operators.backtest import RACE, race_picks
from furlong.operators.groups import latest_per_key
from furlong.sources.store import Store
from furlong.streaming.changelog import ChangeLog
from furlong.streaming.job import StreamingJob


class WinnerPicks(StreamingJob):
    """Scores each start once and picks each race's top-scoring runner, however late it arrives.

    The state store holds one small row per race, and each batch writes only the affected races.
    There is no watermark to evict state, so it is kept in RocksDB rather than on the JVM heap.
    """

    name = "winner_picks"
    output_mode = "update"
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, store: Store, models: Sequence[Model]) -> None:
        super().__init__(store)
        self._models = models
        self._picks = ChangeLog(store, self.name)

    def transform(self, stream: DataFrame) -> DataFrame:
        scored = with_ensemble_predictions(stream, self._models).withColumns(
            {"race_date": F.col("current_day"), "hit": target(F.col("goal_number"))}
        )
        return race_picks(
            scored, "id", "start_number", "horse_name", "mean_pred", "hit"
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._picks.commit(batch, batch_id)

    def read(self) -> DataFrame:
        """Return the latest pick for each race."""
        return latest_per_key(self._picks.read(), RACE, ["batch"]).drop("batch")
