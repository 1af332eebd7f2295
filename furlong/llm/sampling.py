"""Size-bounded sampling of labelled texts for model training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furlong.operators.numbering import exclusive_running_sum
from furlong.session import create_local_df


def sample_per_class(rows: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows, with an equal quota for each class in ``label_col``.

    Rows are selected by content hash, so the sample is independent of row order and partitioning.
    The result includes the scaled hash (``draw``) and ``class_size``, which counts duplicates. A
    prefilter on the hash keeps a few times each class's quota, and only those rows are shuffled.
    It uses the distinct row count, so heavy duplication does not leave a class undersampled.
    """
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *rows.columns), 11) / 2.0**53
    )
    hashed_rows = rows.withColumn("draw", draw)
    counts = hashed_rows.groupBy(label_col).agg(
        F.count("*").cast("double"), F.approx_count_distinct("draw")
    )
    class_stats = counts.take(limit + 1)
    if len(class_stats) > limit:
        raise ValueError(f"a sample of {limit} rows cannot hold every {label_col}")
    quota = limit // max(len(class_stats), 1)
    schema = (
        StructType([rows.schema[label_col]])
        .add("class_size", "double")
        .add("variety", "long")
    )
    return (
        hashed_rows.join(
            F.broadcast(create_local_df(rows.sparkSession, class_stats, schema)),
            label_col,
        )
        .filter(F.col("draw") * F.col("variety") < 2 * quota + 32)
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(label_col).orderBy("draw"))
        )
        .filter(F.col("place") <= quota)
        .drop("place", "variety")
    )


def limit_by_chars(sample: DataFrame, max_chars: int, *class_cols: str) -> DataFrame:
    """Keep rows in ``draw`` order until the cumulative ``text`` length reaches ``max_chars``.

    The row that reaches the limit is kept in full. With ``class_cols``, the limit is per class.
    """
    preceding_chars = exclusive_running_sum(
        F.length("text"), Window.partitionBy(*class_cols).orderBy("draw")
    )
    return (
        sample.withColumn("earlier", preceding_chars)
        .filter(F.col("earlier") < max_chars)
        .drop("earlier")
    )
