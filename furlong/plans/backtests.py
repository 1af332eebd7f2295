"""Jobs that score the stored starts with the saved final models and evaluate the picks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.numeric import logistic
from furlong.functions.racing import target
from furlong.modelling import scoring
from furlong.modelling.contributions import with_contributions
from furlong.modelling.trees import ENSEMBLE_SIZE, Model
from furlong.operators import backtest, metrics
from furlong.operators.extract import as_results
from furlong.operators.features import ROW_COLUMNS
from furlong.operators.merge import latest_starts
from furlong.operators.numbering import rank_within_groups
from furlong.operators.splits import split_by_date_range
from furlong.periods import HELD_OUT, TRAINING, Period
from furlong.schemas import BIGINT, DATE, DOUBLE, INT, schema
from furlong.sources.model_store import ModelStore
from furlong.sources.store import Store

log = logging.getLogger(__name__)

SCORERS = (*(f"pred{index}" for index in range(ENSEMBLE_SIZE)), "mean_pred")
PICK_COLUMN = "mean_pred_high_target"
PREDICTIONS_SCHEMA = schema(
    id=BIGINT,
    round_detail=BIGINT,
    race_date=DATE,
    target=INT,
    **dict.fromkeys(SCORERS, DOUBLE),
    **{PICK_COLUMN: INT},
)


def _load_starts_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[Model]]:
    source = Store(spark, data_dir)
    starts = source.read("race_starts")
    models = ModelStore(source).load_start_models()
    if missing_features := scoring.missing_features(starts, models):
        log.warning(
            "the starts lack these model features, which count as 0: %s",
            missing_features,
        )
    return starts, models


def _predict(starts: DataFrame, models: list[Model]) -> DataFrame:
    results = as_results(scoring.with_ensemble_predictions(starts, models))
    return results.withColumn("target", target(F.col("position_at_finish")))


def _predict_for_period(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return _predict(*_load_starts_and_models(spark, data_dir)).filter(period.contains())


def export_picks(predictions: DataFrame, output: Store) -> DataFrame:
    """Flag the top pick per race, write the predictions as CSV and return the written table."""
    with_picks = backtest.top_pick(
        predictions.select(*ROW_COLUMNS, *SCORERS), "mean_pred", PICK_COLUMN
    )
    output.write("predictions", with_picks, "csv")
    return output.read("predictions", PREDICTIONS_SCHEMA)


def export_and_report(predictions: DataFrame, output: Store) -> DataFrame:
    """Run ``export_picks`` and report the hit rate across all races."""
    exported = export_picks(predictions, output)
    output.report(
        "hit_report", backtest.hit_rate(exported.filter(F.col(PICK_COLUMN) == 1))
    )
    return exported


def winner_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HELD_OUT,
) -> DataFrame:
    """Score the held-out year, pick one winner per race and report the overall hit rate."""
    output = Store(spark, output_dir)
    starts, models = _load_starts_and_models(spark, data_dir)
    predictions = export_picks(
        _predict(starts, models).filter(period.contains()), output
    )
    missing_features = F.lit(scoring.missing_features(starts, models)).cast(
        "array<string>"
    )
    hits = backtest.hit_rate(predictions.filter(F.col(PICK_COLUMN) == 1))
    output.report("hit_report", hits.withColumn("missing_features", missing_features))
    return predictions


def predictions_with_starts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HELD_OUT,
) -> DataFrame:
    """Export the predictions, then join them to the full start records for inspection."""
    output = Store(spark, output_dir)
    starts, models = _load_starts_and_models(spark, data_dir)
    held_out = starts.filter(period.contains("current_day"))
    exported = export_picks(_predict(held_out, models), output)
    joined = backtest.prediction_join_back(held_out, exported.drop("race_date"))
    return output.write("predictions_with_starts", joined, "csv")


def saved_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every start with each saved model and rank it within its race."""
    starts, models = _load_starts_and_models(spark, data_dir)
    models_by_column = dict(
        zip(scoring.prediction_columns(models), models, strict=True)
    )
    race_keys = ["round_detail", "current_day"]
    scores = (
        scoring.with_raw_scores(starts, models_by_column)
        .withColumn("model", F.explode(F.lit(list(range(len(models))))))
        .select(
            "id",
            *race_keys,
            "model",
            F.get(F.array(*models_by_column), "model").alias("raw_score"),
        )
    )
    ranked = rank_within_groups(
        scores, [F.desc("raw_score"), "id"], "race_rank", [*race_keys, "model"]
    ).select(
        "id",
        "model",
        "raw_score",
        logistic(F.col("raw_score")).alias("pred"),
        F.col("race_rank").cast("int"),
    )
    return Store(spark, output_dir).write("model_scores", ranked)


def saved_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact train and test AUC of each saved model and of the ensemble mean."""
    predictions = split_by_date_range(
        _predict(*_load_starts_and_models(spark, data_dir))
    )
    return metrics.auc_of_columns(predictions, SCORERS, by=["split"])


def approx_monthly_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Approximate the ensemble's monthly AUC to within ``tolerance``."""
    predictions = _predict(*_load_starts_and_models(spark, data_dir))
    monthly = predictions.withColumn("month", F.trunc("race_date", "month"))
    return metrics.approx_auc(monthly, "mean_pred", ["month"], tolerance)


def hit_rate_by_field_size(
    spark: SparkSession, data_dir: str, period: Period = HELD_OUT
) -> DataFrame:
    """Compare the top pick's hit rate with a random baseline, by field size and overall."""
    return backtest.hit_rate_by_field_size(_predict_for_period(spark, data_dir, period))


def favourite_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the betting favourite by month, as a baseline for the models."""
    return backtest.favourite_backtest(
        as_results(Store(spark, data_dir).read("race_starts"))
    )


def win_bet_returns(
    spark: SparkSession, data_dir: str, period: Period = HELD_OUT
) -> DataFrame:
    """Compute the picks' daily profit, running balance and drawdown at the recorded odds."""
    return backtest.win_bet_returns(_predict_for_period(spark, data_dir, period))


def bet_type_hits(
    spark: SparkSession, data_dir: str, period: Period = HELD_OUT
) -> DataFrame:
    """Compute the hit rate of the top-scoring runners for each of the seven bet types."""
    starts, models = _load_starts_and_models(spark, data_dir)
    runners = latest_starts(starts.filter(period.contains("current_day")))
    return backtest.bet_type_hits(_predict(runners, models))


def score_calibration(
    spark: SparkSession, data_dir: str, period: Period = HELD_OUT
) -> DataFrame:
    """Compare the class-weighted probabilities with observed win rates, by decile."""
    return metrics.calibration(_predict_for_period(spark, data_dir, period))


def score_contributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HELD_OUT,
    background: Period = TRAINING,
) -> DataFrame:
    """Decompose each held-out score into feature contributions relative to the training period.

    The contributions are exact Shapley values of the saved final models' mean raw score. They sum
    to that score minus the background mean. Returns no rows if the background is empty.
    """
    starts, models = _load_starts_and_models(spark, data_dir)
    scored = scoring.with_ensemble_predictions(
        starts.filter(period.contains("current_day")), models
    )
    races = scored.withColumn("race_date", F.col("current_day"))
    with_picks = backtest.top_pick(races, "mean_pred", PICK_COLUMN)
    explained = with_contributions(
        with_picks, starts.filter(background.contains("current_day")), models
    )
    contributions = explained.select(
        "id",
        F.explode("contributions").alias("feature", "contribution"),
        "score",
        "base_score",
        F.col(PICK_COLUMN).alias("picked"),
    )
    return Store(spark, output_dir).write("score_contributions", contributions)
