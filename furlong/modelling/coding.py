"""Lossless dictionary encoding of feature values.

Scaled counts and rates take eight bytes each and compress poorly, but most values repeat. A
feature's frequent values are replaced by their dictionary index, and the rest are stored verbatim.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from furlong.operators.blocks import BatchTransform
from furlong.session import shuffle_cleanup

# Approximate sample size for the dictionaries. The sample only affects the compression ratio.
DRAWN_ROWS = 100_000

# Maximum number of values per feature to collect to the driver and broadcast.
MOST_VALUES = 16_384

_RARE = -1


def _common_values(rows: DataFrame, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted dictionary as feature indices and values, with a trailing padding value."""
    frequency_window = Window.partitionBy("pos").orderBy(F.desc("count"), "col")
    with shuffle_cleanup(rows.sparkSession):
        entries = (
            rows.filter(F.pmod(F.xxhash64("id"), F.lit(n_rows)) < DRAWN_ROWS)
            .select(F.posexplode_outer("values"))
            .groupBy("pos", "col")
            .count()
            .filter(F.col("count") > 1)
            .withColumn("rank", F.row_number().over(frequency_window))
            .filter(F.col("rank") <= MOST_VALUES)
            .select("pos", "col")
            .toArrow()
            .sort_by([("pos", "ascending"), ("col", "ascending")])
        )
    return entries["pos"].to_numpy(), np.append(entries["col"].to_numpy(), 0.0)


def build_value_codec(
    rows: DataFrame, n_rows: int
) -> tuple[BatchTransform, BatchTransform]:
    """Build the batch encoder and decoder for a DataFrame of ``n_rows`` rows.

    ``rows`` has an ``id`` and ``values``, a column of equal-length numeric arrays. After encoding,
    ``values`` holds dictionary codes and ``rare`` holds the values missing from the dictionary.
    Integer arrays pass through unchanged.
    """
    if not isinstance(rows.schema["values"].dataType.elementType, DoubleType):
        return (lambda batch: batch,) * 2
    broadcast_dictionary = rows.sparkSession.sparkContext.broadcast(
        _common_values(rows, n_rows)
    )

    def get_codec_inputs(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the batch's value matrix, the dictionary and each feature's offset into it."""
        features, dictionary = broadcast_dictionary.value
        matrix = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
        feature_indices = np.arange(matrix.shape[1] + 1, dtype=features.dtype)
        return matrix, dictionary, features.searchsorted(feature_indices)

    def replace_values(batch: pa.RecordBatch, matrix: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * matrix.shape[1]
        values = pa.ListArray.from_arrays(offsets, matrix.ravel())
        return batch.drop_columns("values").append_column("values", values)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix, dictionary, feature_offsets = get_codec_inputs(batch)
        columns = zip(
            np.split(dictionary[:-1], feature_offsets[1:-1]), matrix.T, strict=True
        )
        codes = np.array(
            [entries.searchsorted(column) for entries, column in columns], np.int16
        ).T
        is_rare = dictionary[codes + feature_offsets[:-1]].view(
            np.int64
        ) != matrix.view(np.int64)
        offsets = np.append(0, is_rare.sum(axis=1).cumsum()).astype(np.int32)
        batch = batch.append_column(
            "rare", pa.ListArray.from_arrays(offsets, matrix[is_rare])
        )
        return replace_values(batch, np.where(is_rare, np.int16(_RARE), codes))

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, dictionary, feature_offsets = get_codec_inputs(batch)
        matrix = dictionary[codes + feature_offsets[:-1]]
        matrix[codes == _RARE] = batch["rare"].flatten().to_numpy()
        return replace_values(batch.drop_columns("rare"), matrix)

    return encode, decode
