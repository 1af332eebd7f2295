"""Distributed listing and reading of large numbers of small files.

Spark's file sources keep every file path on the driver. Here the driver tracks only folders, and
the file listing is a DataFrame that can be compared with an earlier one before any file is opened.

Tasks access storage through PyArrow, falling back to Spark's ``binaryFile`` source for filesystems
that PyArrow does not support.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from furlong.schemas import STRING, schema
from furlong.session import create_local_df
from furlong.sources.filesystem import absolute_path, absolute_uri

# Target bytes read per task, and the estimated cost of opening a file, expressed in bytes.
TASK_BYTES = 128 << 20
OPENING_BYTES = 256 << 10

# A task emits a record batch once its buffered file contents reach this size.
_BATCH_BYTES = 16 << 20

_PYARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_pyarrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to use the equivalent PyArrow scheme."""
    scheme, rest = uri.split(":", 1)
    return f"{_PYARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def _get_executor_uri(spark: SparkSession, root: str) -> str | None:
    uri = to_pyarrow_uri(absolute_uri(spark, root))
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return None
    return uri


def _list_files_with_spark(spark: SparkSession, root: str) -> DataFrame:
    files = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    return files.withColumn(
        "path", F.substr("path", F.lit(len(absolute_path(spark, root)) + 2))
    )


def list_files(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """List the ``path`` (relative to ``root``) and ``length`` of each file in the given subfolders.

    As in Spark, empty files and files whose names start with ``.`` or ``_`` are skipped.
    """
    uri = _get_executor_uri(spark, root)
    if uri is None:
        folder = F.regexp_replace("path", r"/[^/]*\z", "")
        return (
            _list_files_with_spark(spark, root)
            .filter(folder.isin(folders))
            .select("path", "length")
        )

    def list_folder_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        for folder in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            entries = [
                {"path": f"{folder}/{file.base_name}", "length": file.size}
                for file in filesystem.get_file_info(
                    FileSelector(f"{base_path}/{folder}")
                )
                if file.is_file
                and file.size
                and not file.base_name.startswith((".", "_"))
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    n_partitions = max(min(len(folders), spark.sparkContext.defaultParallelism), 1)
    folders_df = create_local_df(
        spark, zip(folders), schema(folder=STRING)
    ).repartition(n_partitions)
    return folders_df.mapInArrow(list_folder_files, "path string, length bigint")


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column to a materialised ``list_files`` result, opening only its files."""
    spark = files.sparkSession
    uri = _get_executor_uri(spark, root)
    if uri is None:
        return files.join(
            _list_files_with_spark(spark, root).select("path", "content"), "path"
        )

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            contents, n_bytes = [], 0
            for n_files_read, path in enumerate(batch["path"].to_pylist(), start=1):
                with filesystem.open_input_file(f"{base_path}/{path}") as file:
                    contents.append(file.readall())
                n_bytes += len(contents[-1])
                if n_bytes >= _BATCH_BYTES or n_files_read == len(batch):
                    batch_slice = batch[n_files_read - len(contents) : n_files_read]
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    cost_bytes = files.agg(F.sum(F.col("length") + OPENING_BYTES)).first()[0] or 0
    n_partitions = max(
        math.ceil(cost_bytes / TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    output_schema = StructType(list(files.schema)).add("content", BinaryType())
    return files.repartition(n_partitions, "path").mapInArrow(
        read_contents, output_schema
    )
