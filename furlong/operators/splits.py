"""Dataset splits by race date. Days are never divided, so no race spans two splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.periods import FOLDS, HELD_OUT, TRAINING, Period


def split_by_date_range(
    rows: DataFrame, training: Period = TRAINING, held_out: Period = HELD_OUT
) -> DataFrame:
    """Return the rows in either period, with ``split`` set to ``train`` or ``test``."""
    if training.start < held_out.end and held_out.start < training.end:
        raise ValueError("the held-out period overlaps the training period")
    split = F.when(training.contains(), "train").otherwise("test")
    return rows.filter(training.contains() | held_out.contains()).withColumn(
        "split", split
    )


def expanding_folds(
    rows: DataFrame, period: Period = TRAINING, num_folds: int = FOLDS
) -> DataFrame:
    """Repeat the period's rows per ``fold``: ``train`` before its cutoff, otherwise ``validate``."""
    fold_cutoffs = [
        F.struct(F.lit(fold).alias("fold"), F.lit(cutoff).alias("cut_date"))
        for fold, cutoff in enumerate(period.cuts(num_folds), start=1)
    ]
    role = F.when(F.col("race_date") < F.col("cut_date"), "train").otherwise("validate")
    return (
        rows.filter(period.contains())
        .select("*", F.inline(F.array(*fold_cutoffs)))
        .withColumn("role", role)
    )
