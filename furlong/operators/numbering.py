"""Running totals and consecutive row numbers for data too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from furlong.operators.groups import has_large_group
from furlong.session import checkpoint

SLICE = "_slice"

SortKeys = Sequence[Column | str]


def with_range_slices(rows: DataFrame, order_by: SortKeys) -> DataFrame:
    """Split rows into roughly equal range partitions and add the partition ID as ``SLICE``.

    Partition boundaries are sampled, so the result must be checkpointed if it is read twice.
    """
    return rows.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())


def exclusive_running_sum(measure: Column | str, window: WindowSpec) -> Column:
    """Sum ``measure`` over the preceding rows of an ordered window; 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(measure).over(preceding_window), F.lit(0))


def with_offsets(
    rows: DataFrame,
    order_by: SortKeys,
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive running sum of each measure, grouped by the ``within`` columns.

    Each range partition is summed in its own task, and only the partition totals are combined.
    The ``within`` columns must not be null.
    """
    partitioned = checkpoint(with_range_slices(rows, [*within, *order_by]))
    partition_keys = [*within, SLICE]
    group_window = Window.partitionBy(*within).orderBy(SLICE)
    # Only a group that began in an earlier partition needs an offset, and each partition has at
    # most one such group. This table therefore has fewer rows than there are partitions.
    partition_offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            *partition_keys,
            F.struct(
                *[
                    exclusive_running_sum(name, group_window).alias(name)
                    for name in measures
                ]
            ).alias("_carried"),
            (F.row_number().over(group_window) > 1).alias("_continues"),
        )
        .filter("_continues")
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    offset_cols = [
        (
            F.coalesce(f"_carried.{name}", F.lit(0))
            + exclusive_running_sum(measure, partition_window)
        ).alias(name)
        for name, measure in measures.items()
    ]
    return partitioned.join(
        F.broadcast(partition_offsets), partition_keys, "left"
    ).select(*rows.columns, *offset_cols)


def numbered(
    rows: DataFrame, order_by: SortKeys, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers, either globally or within a few very large groups."""
    offset_rows = with_offsets(rows, order_by, {"_before": F.lit(1)}, within)
    return offset_rows.withColumn(output_col, F.col("_before") + 1).drop("_before")


def rank_within_groups(
    rows: DataFrame, order_by: SortKeys, output_col: str, within: Sequence[str]
) -> DataFrame:
    """Add 1-based row numbers within groups that are normally small, such as races.

    Group sizes are checked first, reading only the key columns. Uses a single window if all groups
    are small, and otherwise falls back to the range-partitioned ``numbered``.
    """
    if has_large_group(rows, within):
        return numbered(rows, order_by, output_col, within)
    group_window = Window.partitionBy(*within).orderBy(*order_by)
    return rows.withColumn(output_col, F.row_number().over(group_window).cast("bigint"))
