"""Binary classification metrics, with winners (``target`` 1) as the positive class."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.operators.groups import union_tables
from furlong.operators.numbering import (
    SLICE,
    with_range_slices,
    numbered,
    exclusive_running_sum,
)
from furlong.session import checkpoint, checkpoint_to_parquet

# (scorer ID, scores for a batch of rows, boolean mask of the winning rows)
ScoredBatch = tuple[int, np.ndarray, np.ndarray]


def _class_counts() -> list[Column]:
    is_winner = F.col("target") == 1
    return [
        F.count_if(is_winner).alias("winners"),
        F.count_if(~is_winner).alias("losers"),
    ]


def _merge_score_ranges(
    range_counts: DataFrame, by: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``winners``, ``losers`` and concordant ``pairs`` across consecutive score ranges.

    Each winner also forms a concordant pair with every loser in a lower range.
    """
    losers_below = exclusive_running_sum(
        "losers", Window.partitionBy(*by).orderBy(order_col)
    )
    return (
        range_counts.withColumn(
            "pairs", F.col("pairs") + F.col("winners").cast("double") * losers_below
        )
        .groupBy(*by)
        .agg(
            *[F.sum(name).alias(name) for name in ("winners", "losers", "pairs")],
            *extra_aggs,
        )
    )


def _total_pair_count() -> Column:
    return F.col("winners").cast("double") * F.col("losers")


def _auc_from_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    return totals.select(
        *by,
        F.col("winners").alias("n_winners"),
        F.col("losers").alias("n_losers"),
        F.try_divide("pairs", _total_pair_count()).alias("auc"),
    )


def _count_classes_by_score(
    rows: DataFrame, score_col: str, by: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*by, score_col).agg(*_class_counts())


def _exact_auc(score_counts: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    partitioned = with_range_slices(score_counts, [*by, score_col]).withColumn(
        "pairs", _total_pair_count() / 2
    )
    return _auc_from_totals(
        _merge_score_ranges(
            _merge_score_ranges(partitioned, [*by, SLICE], score_col), by, SLICE
        ),
        by,
    )


def roc_auc(rows: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    """Compute the exact AUC per group. Ties count as half, and single-class groups return null.

    Distinct scores are range-partitioned and aggregated in parallel, so a group of any size is
    reduced to one row per partition before the final aggregation.
    """
    return _exact_auc(_count_classes_by_score(rows, score_col, by), score_col, by)


def auc_of_columns(
    rows: DataFrame, score_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact AUC of each score column in one pass, with its name in ``scorer``."""
    unpivoted = rows.unpivot([*by, "target"], list(score_cols), "scorer", "score")
    return roc_auc(unpivoted, "score", [*by, "scorer"])


def auc_of_batches(
    rows: DataFrame, score_batch: Callable[[pa.RecordBatch], Iterator[ScoredBatch]]
) -> DataFrame:
    """Compute the exact AUC per ``scorer`` by applying ``score_batch`` to each Arrow batch.

    Equal scores are pre-aggregated within each batch, so evaluating hundreds of scorers requires
    neither a column per scorer nor a row per start.
    """

    def count_by_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scorer_id, scores, is_winner in score_batch(batch):
                unique_scores, inverse = np.unique(scores, return_inverse=True)
                if len(unique_scores):
                    yield pa.record_batch(
                        {
                            "scorer": np.full(len(unique_scores), scorer_id),
                            "score": unique_scores,
                            "winners": np.bincount(
                                inverse[is_winner], minlength=len(unique_scores)
                            ),
                            "losers": np.bincount(
                                inverse[~is_winner], minlength=len(unique_scores)
                            ),
                        }
                    )

    score_counts = (
        rows.mapInArrow(
            count_by_score, "scorer bigint, score double, winners bigint, losers bigint"
        )
        .groupBy("scorer", "score")
        .agg(*[F.sum(name).alias(name) for name in ("winners", "losers")])
    )
    return _exact_auc(score_counts, "score", ["scorer"])


def approx_auc(
    rows: DataFrame,
    probability_col: str,
    by: Sequence[str],
    tolerance: float,
    num_bins: int = 1024,
) -> DataFrame:
    """Approximate the AUC per group to within ``tolerance``, using a histogram to avoid a sort.

    Only pairs in the same bin can be misranked, which bounds the error. Groups whose error bound
    exceeds ``tolerance`` fall back to the exact computation.
    """
    has_distinct_scores = F.min(probability_col) < F.max(probability_col)
    histogram = (
        rows.groupBy(*by, F.floor(F.col(probability_col) * num_bins).alias("bin"))
        .agg(*_class_counts(), has_distinct_scores.alias("mixed"))
        .withColumn("pairs", _total_pair_count() / 2)
        .withColumn("doubt", F.when(F.col("mixed"), F.col("pairs")).otherwise(0))
    )
    totals = checkpoint(
        _merge_score_ranges(histogram, by, "bin", F.sum("doubt").alias("doubt"))
    )
    within_tolerance = F.col("doubt") <= tolerance * _total_pair_count()
    estimates = _auc_from_totals(totals.filter(within_tolerance), by)
    fallback_groups = totals.filter(~within_tolerance)
    if fallback_groups.isEmpty():
        return estimates
    score_counts = _count_classes_by_score(rows, probability_col, by).join(
        checkpoint_to_parquet(fallback_groups), list(by), "semi"
    )
    return union_tables([estimates, _exact_auc(score_counts, probability_col, by)])


def calibration(predictions: DataFrame, score_col: str = "mean_pred") -> DataFrame:
    """Compare observed win rates with predicted probabilities for each score decile."""
    scores = checkpoint(predictions.select("id", "target", score_col))
    decile = F.expr(f"int(10 * (position - 1) div {max(scores.count(), 1)}) + 1")
    return (
        numbered(scores, [score_col, "id"], "position")
        .groupBy(decile.alias("decile"))
        .agg(
            F.count("*").alias("n_starts"),
            F.sum("target").alias("wins"),
            F.avg("target").alias("win_rate"),
            F.min(score_col).alias("min_pred"),
            F.max(score_col).alias("max_pred"),
            F.avg(score_col).alias("avg_pred"),
        )
    )
