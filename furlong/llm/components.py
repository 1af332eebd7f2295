"""Distributed connected components, without collecting any component on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.frames import batch_bytes, join_summary
from furlong.session import Scratch

_BYTES_PER_LINK = 16


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge linked components in memory. Each node is labelled with its component's minimum id."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        unmerged = left != right
        if not unmerged.any():
            return labels
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents


def _contract_links(links: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each chunk of about ``chunk_size`` edges into stars rooted at their minimum ids."""

    def chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield chunk
                chunk = []
        if chunk:
            yield chunk

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, chunk_batches(batches)):
            endpoints = np.concatenate([column.to_numpy() for column in chunk.columns])
            nodes, local_ids = np.unique(endpoints, return_inverse=True)
            parents = nodes[
                merge_component_labels(np.arange(len(nodes)), *np.split(local_ids, 2))
            ]
            is_leaf = parents != nodes
            yield pa.record_batch({"id": nodes[is_leaf], "parent": parents[is_leaf]})

    n_partitions = links.count() // chunk_size + 1
    return links.coalesce(n_partitions).mapInArrow(
        contract_partition, "id long, parent long"
    )


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``id`` and ``component`` (minimum reachable id) per node of a two-column edge list.

    Every edge points to a smaller id. Each iteration reattaches every node to its grandparent and
    links its other parents to its smallest one, until only star graphs remain. This converges
    quickly even for long chains, and the number of edges never grows. Each iteration is
    checkpointed to the shared scratch directory.
    """
    chunk_size = batch_bytes(links.sparkSession) // _BYTES_PER_LINK + 1
    while True:
        edges = scratch.table(_contract_links(scratch.table(links), chunk_size))
        endpoints = edges.select(
            F.explode(F.array("id", "parent")).alias("id"), "parent"
        )
        parents = scratch.table(
            endpoints.groupBy("id").agg(
                F.min("parent").alias("least"), F.max("parent").alias("most")
            )
        )
        if parents.filter(F.col("least") != F.col("most")).isEmpty():
            return parents.select("id", F.col("least").alias("component"))
        grandparents = parents.select(
            F.col("id").alias("parent"), F.col("least").alias("grandparent")
        )
        source_id = F.when(F.col("parent") == F.col("least"), F.col("id")).otherwise(
            F.col("least")
        )
        joined = join_summary(edges, grandparents, ["parent"], "id").join(parents, "id")
        links = joined.select(source_id.alias("id"), "grandparent")


def with_component(
    rows: DataFrame,
    key: str,
    components: DataFrame,
    output_col: str,
    salt_col: str | None = None,
) -> DataFrame:
    """Add the component of node ``key`` as ``output_col``. Isolated nodes get their own id.

    If ``key`` can be heavily skewed, pass ``salt_col`` to salt the join by that column.
    """
    labels = components.select(
        F.col("id").alias(key), F.col("component").alias(output_col)
    )
    if salt_col is None:
        labelled = rows.join(labels, key, "left")
    else:
        labelled = join_summary(rows, labels, [key], salt_col, "left")
    return labelled.withColumn(output_col, F.coalesce(output_col, key))
