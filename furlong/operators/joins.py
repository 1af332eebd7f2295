"""Equi-joins that keep partitions balanced when join keys are skewed."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from furlong.operators.blocks import (
    BATCH_ROWS,
    PartitionPlan,
    cogroup_by_period,
    plan_partitions,
)
from furlong.operators.groups import group_limit, union_tables
from furlong.schemas import BIGINT, DOUBLE, INT, STRING, schema
from furlong.session import create_local_df

# Minimum hash buckets for skew detection; eight per shuffle partition are used if that is more.
MIN_BUCKETS = 4096

# Maps the hash of each skewed key to its number of salt values.
SaltCounts = Mapping[int, int]


class Lookup(NamedTuple):
    """A lookup table to join on ``keys``, with join type ``how`` (``inner`` or ``left``).

    If the table can have duplicate keys, ``row_id`` names a unique row identifier. A table that
    passes ``fits_broadcast`` can be marked ``small``: its join needs no shuffle and no salting.
    """

    table: DataFrame
    keys: Sequence[str]
    how: str = "left"
    row_id: str | None = None
    small: bool = False


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold. Runs no Spark job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    query_execution = df._jdf.queryExecution()
    return (
        threshold >= 0
        and int(str(query_execution.optimizedPlan().stats().sizeInBytes())) <= threshold
    )


def join_lookups(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    row_id: str = "id",
    skew_threshold: int | None = None,
) -> DataFrame:
    """Join each lookup in turn to ``rows``, which are uniquely identified by ``row_id``.

    The join keys are scanned first to detect skew on either side. Skewed keys are salted, and their
    matching rows are replicated for each salt value. Without skew, these are plain joins. A key is
    never salted unless it exceeds ``skew_threshold`` rows, by default the session's group limit.
    """
    shuffle_lookups = {
        index: lookup for index, lookup in enumerate(lookups) if not lookup.small
    }
    salt_counts = _find_skewed_keys(
        rows, shuffle_lookups, skew_threshold or group_limit(rows.sparkSession)
    )
    for index, lookup in enumerate(lookups):
        rows = _salted_join(
            rows,
            row_id,
            lookup,
            salt_counts[index, "left"],
            salt_counts[index, "right"],
        )
    return rows


def join_by_period(
    rows: DataFrame, lookups: Sequence[Lookup], period: str, row_id: str = "id"
) -> DataFrame:
    """Join lookups whose keys all include the day or week ``period``, as ``join_lookups`` would.

    The tables are cogrouped by period, so each is shuffled once, in blocks, however many lookups
    there are. Oversized periods fall back to ``join_lookups``. So does the whole join if all
    lookups are small, or if one has a skewed key, which would cause row explosion in one task.
    """
    non_unique_lookups = {
        index: lookup for index, lookup in enumerate(lookups) if lookup.row_id
    }
    skew_threshold = group_limit(rows.sparkSession)
    if all(lookup.small for lookup in lookups) or _find_skewed_keys(
        rows.limit(0), non_unique_lookups, skew_threshold
    ):
        return join_lookups(rows, lookups, row_id)
    is_date = isinstance(rows.schema[period].dataType, DateType)
    input_dfs = [rows, *(lookup.table for lookup in lookups)]
    plan = plan_partitions(input_dfs, F.unix_date(period) if is_date else F.col(period))
    joined_df = _cogroup_join(rows, lookups, plan)
    if not plan.crowded:
        return joined_df
    fallback_lookups = [
        lookup._replace(table=plan.rest(lookup.table)) for lookup in lookups
    ]
    return union_tables(
        [joined_df, join_lookups(plan.rest(rows), fallback_lookups, row_id)]
    )


def _cogroup_join(
    rows: DataFrame, lookups: Sequence[Lookup], plan: PartitionPlan
) -> DataFrame:
    join_specs = [(list(lookup.keys), lookup.how == "left") for lookup in lookups]

    def find_matches(left: pa.Table, right: pa.Table, keys: list[str]) -> tuple:
        """Return ``right`` sorted by encoded key, and each left row's match offset and count."""
        codes = np.zeros(len(left) + len(right), np.int64)
        for key in keys:
            values = pa.concat_arrays(left[key].chunks + right[key].chunks)
            value_codes = values.dictionary_encode(
                null_encoding="encode"
            ).indices.to_numpy()
            codes = np.unique(codes * len(codes) + value_codes, return_inverse=True)[1]
        left_codes = codes[: len(left)]
        right_codes = codes[len(left) :]
        counts = np.bincount(right_codes, minlength=len(codes))
        sorted_right = right.take(right_codes.argsort(stable=True)).drop_columns(keys)
        return sorted_right, (counts.cumsum() - counts)[left_codes], counts[left_codes]

    def join_group(left: pa.Table, *lookup_tables: pa.Table) -> Iterator[pa.Table]:
        matches = [
            find_matches(left, right, keys)
            for right, (keys, _) in zip(lookup_tables, join_specs, strict=True)
        ]
        fanout = np.ones(len(left), np.int64)
        for (*_, counts), (_, is_left_join) in zip(matches, join_specs, strict=True):
            fanout *= np.maximum(counts, is_left_join)
        end_offsets = fanout.cumsum()
        for start in range(0, end_offsets[-1], BATCH_ROWS):
            output_idx = np.arange(start, min(start + BATCH_ROWS, end_offsets[-1]))
            left_idx = end_offsets.searchsorted(output_idx, "right")
            # Each left row expands to the Cartesian product of its matches across the lookups.
            product_idx = output_idx - end_offsets[left_idx] + fanout[left_idx]
            arrays = left.take(left_idx).columns
            for right, match_offsets, counts in matches:
                product_idx, match_idx = np.divmod(
                    product_idx, np.maximum(counts[left_idx], 1)
                )
                right_idx = pa.array(
                    match_offsets[left_idx] + match_idx, mask=counts[left_idx] == 0
                )
                arrays += [column.take(right_idx) for column in right.columns]
            yield pa.table(arrays, output_columns)

    input_dfs = [rows]
    output_schema = StructType(list(rows.schema))
    for lookup_df, keys, *_ in lookups:
        key_casts = {
            key: F.col(key).try_cast(rows.schema[key].dataType) for key in keys
        }
        input_dfs.append(lookup_df.withColumns(key_casts).dropna(subset=list(keys)))
        for field in lookup_df.drop(*keys).schema:
            output_schema.add(field.name, field.dataType)
    output_columns = output_schema.names
    return cogroup_by_period(input_dfs, plan, join_group, output_schema)


def _key_hash(lookup: Lookup) -> Column:
    # Equal keys must have the same hash on both sides, even if one side has a narrower type.
    lookup_schema = lookup.table.schema
    return F.xxhash64(
        *[F.col(key).try_cast(lookup_schema[key].dataType) for key in lookup.keys]
    )


def _find_skewed_keys(
    rows: DataFrame, lookups: Mapping[int, Lookup], skew_threshold: int
) -> dict[tuple[int, str], SaltCounts]:
    """Return the salt counts of skewed keys, by lookup index and join side.

    A key is skewed if its row count exceeds both ``skew_threshold`` and the average shuffle
    partition size. Each side therefore has fewer skewed keys than partitions, and all are salted.
    Rows are first counted per hash bucket, which keeps the shuffle minimal. Individual keys are
    counted only within skewed buckets.
    """
    spark = rows.sparkSession
    salt_counts = defaultdict(dict)
    if not lookups:
        return salt_counts
    hashes = {index: _key_hash(lookup) for index, lookup in lookups.items()}
    left_keys_df = rows.select(F.posexplode(F.array(*hashes.values())))
    side_dfs = [
        left_keys_df.select(F.lit("left"), F.get(F.lit(list(hashes)), "pos"), "col")
    ]
    for index, lookup in lookups.items():
        if lookup.row_id:
            non_null_df = lookup.table.dropna(subset=list(lookup.keys))
            side_dfs.append(
                non_null_df.select(F.lit("right"), F.lit(index), hashes[index])
            )
    keys_df = union_tables(df.toDF("side", "lookup", "key") for df in side_dfs)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys_df = keys_df.withColumn(
        "bucket", F.pmod("key", F.lit(max(MIN_BUCKETS, 8 * num_partitions)))
    )
    bucket_keys = ["lookup", "side", "bucket"]
    is_skewed = F.col("count") > F.col("most")
    avg_partition_rows = (
        F.sum("count").over(Window.partitionBy("lookup", "side")) / num_partitions
    )
    counts_df = (
        keys_df.groupBy(*bucket_keys)
        .count()
        .withColumn("most", F.greatest(avg_partition_rows, F.lit(skew_threshold)))
    )
    if skewed_buckets := counts_df.filter(is_skewed).drop("count").collect():
        bucket_schema = schema(lookup=INT, side=STRING, bucket=BIGINT, most=DOUBLE)
        buckets_df = create_local_df(spark, skewed_buckets, bucket_schema)
        counts_df = (
            keys_df.join(F.broadcast(buckets_df), bucket_keys)
            .groupBy(*bucket_keys, "most", "key")
            .count()
        )
        for row in counts_df.filter(is_skewed).collect():
            # Use several salts per partition to limit imbalance when two hash to the same one.
            rows_per_salt = max(skew_threshold, row.most / 4)
            salt_counts[row.lookup, row.side][row.key] = math.ceil(
                row["count"] / rows_per_salt
            )
    return salt_counts


def _salted_join(
    rows: DataFrame,
    row_id: str,
    lookup: Lookup,
    left_salts: SaltCounts,
    right_salts: SaltCounts,
) -> DataFrame:
    if not left_salts and not right_salts:
        return rows.join(lookup.table, list(lookup.keys), lookup.how)
    salt_counts = [
        (key, left_salts.get(key, 1), right_salts.get(key, 1))
        for key in {*left_salts, *right_salts}
    ]
    salt_counts_df = create_local_df(
        rows.sparkSession, salt_counts, schema(_key=BIGINT, _left=INT, _right=INT)
    )

    def add_salt(
        df: DataFrame, salt_by: str | None, side: str, other_side: str
    ) -> DataFrame:
        num_salts = {name: F.coalesce(name, F.lit(1)) for name in (side, other_side)}
        return (
            df.join(
                F.broadcast(salt_counts_df), _key_hash(lookup) == F.col("_key"), "left"
            )
            .withColumn(
                f"{side}_part", F.pmod(F.hash(salt_by or F.lit(0)), num_salts[side])
            )
            .withColumn(
                f"{other_side}_part",
                F.explode(F.sequence(F.lit(0), num_salts[other_side] - 1)),
            )
            .drop("_key", "_left")
        )

    rows = add_salt(rows, row_id, "_left", "_right")
    lookup_df = add_salt(lookup.table, lookup.row_id, "_right", "_left").drop("_right")
    salt_columns = ["_left_part", "_right_part"]
    joined_df = rows.join(lookup_df, [*lookup.keys, *salt_columns], lookup.how)
    if right_salts:
        # A replicated row always has matches, so drop unmatched copies from empty salt buckets.
        joined_df = joined_df.filter(
            F.isnotnull(lookup.row_id) | (F.coalesce("_right", F.lit(1)) == 1)
        )
    return joined_df.drop(*salt_columns, "_right")
