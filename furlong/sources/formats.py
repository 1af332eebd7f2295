"""File readers and writers configured for lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from furlong.sources import filesystem

_CSV_VALUES = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV = {**_CSV_VALUES, "header": True, "encoding": "UTF-8", "lineSep": "\n"}

# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless
# nullValue is overridden, so set it to a Unicode non-character.
CSV_VALUE_OPTIONS = {**_CSV_VALUES, "nullValue": "\uffff"}

_READ_OPTIONS = {
    "csv": {
        **_CSV,
        **CSV_VALUE_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}
_WRITE_OPTIONS = {
    "csv": _CSV,
    "json": {"ignoreNullFields": False},
    "parquet": {"compression": "zstd"},
}

# Write options for large text files. Readers infer the compression from the file extension.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

FORMATS = ("parquet", "csv", "json")

# By default, a file stream ignores files more than a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_files(
    spark: SparkSession,
    paths: str | list[str],
    file_format: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read Parquet, JSON Lines, or CSV with a header, inferring the schema if none is given.

    CSV values may contain line breaks, so each CSV file is read by a single task. This suits
    Spark's own multi-file exports; use ``csv_scan`` for large or potentially malformed files.
    """
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    if schema is None:
        return reader.load(paths, inferSchema=True)
    return reader.load(paths, schema=schema)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    batch_bytes: int,
) -> DataFrame:
    """Stream a single file, or the files arriving in a folder, in size-limited micro-batches."""
    if filesystem.is_file(spark, path):
        # File streams require a folder or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    options = {
        **_READ_OPTIONS[file_format],
        **NO_FILE_AGE_LIMIT_OPTIONS,
        "maxBytesPerTrigger": batch_bytes,
    }
    return spark.readStream.load(path, file_format, schema, **options)


def create_writer(
    rows: DataFrame,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: object,
) -> DataFrameWriter:
    """Create a writer that fails if the output exists and adds a ``_SUCCESS`` marker on commit."""
    return (
        rows.write.format(file_format)
        .mode("errorifexists")
        .options(
            **_WRITE_OPTIONS[file_format] | options, partitionOverwriteMode="static"
        )
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .partitionBy(*partition_by)
    )


def write_files(
    rows: DataFrame, path: str, file_format: str, **options: object
) -> None:
    """Write ``rows`` to ``path`` using ``create_writer``."""
    create_writer(rows, file_format, **options).save(path)
