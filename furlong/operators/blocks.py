"""Co-partition wide rows by day or week, shuffling them as compressed columnar blocks.

Spark's shuffle row format uses eight bytes per number and interleaves unrelated values. A columnar
layout needs a fraction of that space, so tasks serialize their rows into blocks before the shuffle.
"""

import math
import operator
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furlong.operators.groups import group_limit, union_tables

# Target row counts for combining consecutive periods into groups, and groups into tasks.
GROUP_ROWS = 10_000
TASK_ROWS = 200_000

# A group must fit in a task's memory, so cap a period's total rows and its share of any one table.
MOST_PERIOD_ROWS = 2_000_000
MOST_SHARE = 1 / 16

# Maximum rows per Arrow batch returned to Spark.
BATCH_ROWS = 10_000

# A task flushes its buffered rows to blocks once they reach this size.
_HELD_BYTES = 64 << 20

# At or above this row count, a block is smaller as Parquet than as a compressed Arrow stream.
_PARQUET_ROWS = 200

BlockSerializer = Callable[[pa.Table], bytes]
BlockDeserializer = Callable[[bytes], pa.Table]
BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


class PartitionPlan(NamedTuple):
    """Period-to-group and group-to-task assignments, plus the oversized or null periods."""

    period: Column
    groups: dict[int, int]
    tasks: dict[int, int]
    crowded: list[int | None]

    def rest(self, rows: DataFrame) -> DataFrame:
        """Return the rows with an oversized or null period, which ``cogroup_by_period`` skips."""
        oversized = [period for period in self.crowded if period is not None]
        return rows.where(self.period.isNull() | self.period.isin(oversized))


def _group_keys_by_size(sizes: Mapping[int, int], target_size: float) -> dict[int, int]:
    """Map ascending keys to group IDs, starting a new group once ``target_size`` is reached."""
    group_ids, group_id, group_size = {}, 0, 0
    for key, size in sorted(sizes.items()):
        if group_size >= target_size:
            group_id, group_size = group_id + 1, 0
        group_ids[key], group_size = group_id, group_size + size
    return group_ids


def plan_partitions(
    tables: Sequence[DataFrame], period: Column, most: int = MOST_PERIOD_ROWS
) -> PartitionPlan:
    """Assign the periods of the first table to tasks in ascending order.

    Row counts per period are collected to the driver, so ``period`` must have bounded cardinality,
    as calendar dates do. A period is oversized, and left unassigned, if it has more than ``most``
    rows across all tables or a large share of any one table.
    """
    spark, period = tables[0].sparkSession, period.cast("bigint")
    sides = [rows.select(F.lit(side), period) for side, rows in enumerate(tables)]
    counts = (
        union_tables(side.toDF("side", "period") for side in sides)
        .groupBy("side", "period")
        .count()
    )
    sizes = [Counter() for _ in tables]
    for side, period_id, size in counts.collect():
        sizes[side][period_id] = size
    min_limit = group_limit(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = [
        max(min_limit, period_sizes.total() * MOST_SHARE) for period_sizes in sizes
    ]

    def is_assignable(period_id: int | None) -> bool:
        n_rows = [side[period_id] for side in sizes]
        return (
            period_id is not None
            and sum(n_rows) <= most
            and all(map(operator.le, n_rows, limits))
        )

    assignable = {
        period_id: size
        for period_id, size in sizes[0].items()
        if is_assignable(period_id)
    }
    task_rows = min(max(min_limit, sizes[0].total() / n_partitions), TASK_ROWS)
    groups = _group_keys_by_size(assignable, min(GROUP_ROWS, task_rows))
    group_sizes = Counter()
    for period_id, group in groups.items():
        group_sizes[group] += assignable[period_id]
    unassigned = [period_id for period_id in sizes[0] if period_id not in assignable]
    return PartitionPlan(
        period, groups, _group_keys_by_size(group_sizes, task_rows), unassigned
    )


def _make_block_codec() -> tuple[BlockSerializer, BlockDeserializer]:
    """Return the functions that tasks use to serialize and deserialize blocks of any schema."""

    def write_parquet(table: pa.Table, sink: pa.NativeFile) -> None:
        # IDs and counts differ only in their low bytes, so byte stream split avoids repeating a
        # dictionary in every block. Nested columns are dictionary-encoded only if all columns are.
        integer_columns = [
            field.name for field in table.schema if pa.types.is_integer(field.type)
        ]
        other_columns = [
            name for name in table.column_names if name not in integer_columns
        ]
        pq.write_table(
            table,
            sink,
            compression="zstd",
            write_statistics=False,
            use_dictionary=any(map(pa.types.is_nested, table.schema.types))
            or other_columns,
            use_byte_stream_split=integer_columns,
        )

    def serialize(table: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        # Parquet does not compress its footer, which is a large part of a short, wide block.
        with pa.CompressedOutputStream(sink, "zstd") as compressed:
            if len(table) >= _PARQUET_ROWS:
                write_parquet(table, compressed)
            else:
                with pa.ipc.new_stream(compressed, table.schema) as stream:
                    stream.write_table(table)
        return sink.getvalue().to_pybytes()

    def deserialize(block: bytes) -> pa.Table:
        content = pa.CompressedInputStream(pa.BufferReader(block), "zstd").read()
        if content.startswith(b"PAR1"):
            return pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
        return pa.ipc.open_stream(content).read_all()

    return serialize, deserialize


def _serialize_to_blocks(
    rows: DataFrame,
    plan: PartitionPlan,
    block: BlockSerializer,
    encode: BatchTransform | None = None,
    alike: Sequence[str] = (),
) -> DataFrame:
    groups, tasks = plan.groups, plan.tasks
    sort_keys = [(name, "ascending") for name in alike if name in rows.columns]

    def build_blocks(table: pa.Table) -> Iterator[pa.RecordBatch]:
        periods, period_indices = np.unique(
            table["_period"].to_numpy(), return_inverse=True
        )
        group_ids = np.array([groups.get(period, -1) for period in periods.tolist()])[
            period_indices
        ]
        order = (
            pc.sort_indices(table, sort_keys).to_numpy()
            if sort_keys
            else np.arange(len(table))
        )
        order = order[group_ids[order].argsort(stable=True)]
        table = table.drop_columns("_period").take(order)
        group_spans = np.unique(group_ids[order], return_index=True, return_counts=True)
        for group, offset, size in zip(
            *(array.tolist() for array in group_spans), strict=True
        ):
            if group in tasks:
                data = block(table.slice(offset, size))
                yield pa.record_batch(
                    {"task": [tasks[group]], "group": [group], "block": [data]}
                )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in map(encode, filter(len, batches)) if encode else batches:
            buffer.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= _HELD_BYTES:
                yield from build_blocks(pa.Table.from_batches(buffer))
                buffer, n_bytes = [], 0
        if buffer:
            yield from build_blocks(pa.Table.from_batches(buffer))

    keyed_rows = rows.withColumn("_period", plan.period).where(F.isnotnull("_period"))
    return keyed_rows.mapInArrow(
        serialize_partition, "task bigint, group bigint, block binary"
    )


def shuffle_as_blocks(
    rows: DataFrame,
    n_tasks: int,
    task: Column,
    serialize: BlockSerializer,
    encode: BatchTransform | None = None,
) -> DataFrame:
    """Serialize rows into a ``block`` column and shuffle to the zero-based partition ``task``.

    If ``encode`` shrinks the batches, more of them fit in the buffer and blocks hold more rows.
    """
    identity = {task_id: task_id for task_id in range(n_tasks)}
    blocks = _serialize_to_blocks(
        rows, PartitionPlan(task, identity, identity, []), serialize, encode
    )
    return blocks.repartitionById(n_tasks, F.col("task").cast("int")).select("block")


def repartition_in_blocks(rows: DataFrame, n_tasks: int, task: Column) -> DataFrame:
    """Repartition like ``repartitionById``, but in blocks. ``task`` must be in [0, ``n_tasks``)."""
    serialize, deserialize = _make_block_codec()

    def deserialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["block"]):
            yield from deserialize(block.as_py()).to_batches(BATCH_ROWS)

    return shuffle_as_blocks(rows, n_tasks, task, serialize).mapInArrow(
        deserialize_partition, rows.schema
    )


def cogroup_by_period(
    tables: Sequence[DataFrame],
    plan: PartitionPlan,
    process_group: Callable[..., Iterable[pa.Table]],
    output_schema: StructType,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Apply ``process_group`` to each group of periods, passing one Arrow table per input.

    The result is ordered by group, and each input is shuffled once. Rows within a block are sorted
    by the ``alike`` columns, which improves compression if rows with equal keys are similar.
    """
    schemas = [to_arrow_schema(rows.schema) for rows in tables]
    serialize, deserialize = _make_block_codec()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for _, group_blocks in groupby(blocks, lambda row: row[0].as_py()):
            inputs = [[] for _ in schemas]
            for _, side, block in group_blocks:
                inputs[side.as_py()].append(deserialize(block.as_py()))
            inputs = [
                pa.concat_tables(side or [schema.empty_table()]).combine_chunks()
                for side, schema in zip(inputs, schemas, strict=True)
            ]
            for table in process_group(*inputs):
                yield from table.to_batches(BATCH_ROWS)

    sides = [
        _serialize_to_blocks(rows, plan, serialize, alike=alike) for rows in tables
    ]
    return (
        union_tables(
            blocks.withColumn("side", F.lit(index))
            for index, blocks in enumerate(sides)
        )
        .repartitionById(
            max(plan.tasks.values(), default=0) + 1, F.col("task").cast("int")
        )
        .select("group", "side", "block")
        .sortWithinPartitions("group")
        .mapInArrow(process_partition, output_schema)
    )


def sort_by_integer_key(rows: DataFrame, key: str) -> DataFrame:
    """Sort by an integer column. The input is scanned repeatedly, so it should be materialised.

    Equal-width key ranges are shuffled as blocks. Small or skewed inputs fall back to ``orderBy``.
    """
    n_rows, low, high = rows.agg(F.count(key), F.min(key), F.max(key)).first()
    if n_rows > TASK_ROWS:
        width = (high - low) // math.ceil(
            4 * max(n_rows / TASK_ROWS, 1 / MOST_SHARE)
        ) + 1
        plan = plan_partitions([rows], F.expr(f"{key} div {width}"))
        if not plan.crowded:
            return cogroup_by_period(
                [rows], plan, lambda table: [table.sort_by(key)], rows.schema
            )
    # The secondary sort key lets Spark split a hot key across partitions.
    return rows.orderBy(key, F.monotonically_increasing_id())
