"""Read and write downloaded reports, stored as one file per download.

All download metadata is encoded in the file path::

    <source>/<yyyy-mm>/<report_date>_<meet>_<report_id>_<fetched_at in microseconds>_<kind>.txt
"""

import codecs
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, suppress
from posixpath import dirname
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.dates import week_round
from furlong.functions.text import preformatted_text
from furlong.session import configured, checkpoint_to_parquet
from furlong.sources.file_list import list_files, to_pyarrow_uri, with_content
from furlong.sources.filesystem import absolute_uri, create_folder, subfolders
from furlong.sources.formats import NO_FILE_AGE_LIMIT_OPTIONS

SOURCES = ("race_reports", "roster_reports")
PATH_FIELDS = ("source", "report_date", "meet", "report_id", "fetched_at", "kind")
PATH_PATTERN = r"(?:\A|/)([^/]+)/[^/]+/([^/_]+)_(-?\d+)_(-?\d+)_(-?\d+)_([^/]*)\.txt\z"

BATCH_BYTES = 64 * 2**30

# CP949 is a superset of EUC-KR, the encoding of older reports.
CHARSETS = ("UTF-8", "CP949")

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_SCAN_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.txt"}


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to a few megabytes.

    By default a batch has thousands of rows, each held in memory several times during transcoding.
    """
    return configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"})


def _relative_path() -> Column:
    # The kind is free text, so percent-encode it. Use ~ instead of %, which URIs would mangle.
    kind = F.translate(F.url_encode("kind"), "%", "~")
    fields = ["report_date", "meet", "report_id", F.unix_micros("fetched_at"), kind]
    file_name = F.concat(F.concat_ws("_", *fields), F.lit(".txt"))
    return F.concat_ws(
        "/", "source", F.date_format("report_date", "yyyy-MM"), file_name
    )


def save_report_files(
    downloads: DataFrame, folder: str, content: Column | None = None
) -> int:
    """Deduplicate the non-empty downloads, save each as a file, and return their count.

    Each file contains ``content``, which defaults to the UTF-8 body. Spark's text sink cannot set
    file names or omit the trailing newline, so tasks write through PyArrow, which must support the
    target file system. Files are written atomically, so task retries and reruns can skip existing
    ones.
    """
    for source in SOURCES:
        create_folder(downloads.sparkSession, f"{folder}/{source}")
    uri = to_pyarrow_uri(absolute_uri(downloads.sparkSession, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), created_folders = FileSystem.from_uri(uri), set()
        for batch in batches:
            paths = [f"{root}/{path}" for path in batch["path"].to_pylist()]
            for file_info, data in zip(
                fs.get_file_info(paths), batch["content"], strict=True
            ):
                if file_info.is_file:
                    continue
                if (parent := dirname(file_info.path)) not in created_folders:
                    fs.create_dir(parent)
                    created_folders.add(parent)
                temp_path = f"{parent}/.{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(data.as_py())
                fs.move(temp_path, file_info.path)
            yield pa.record_batch({"files": [batch.num_rows]})

    content = F.col("body").cast("binary") if content is None else content
    file_counts = (
        downloads.filter(F.col("body") != "")
        .dropDuplicates(["source", "report_id"])
        .select(_relative_path().alias("path"), content.alias("content"))
        .mapInArrow(write_partition, "files bigint")
    )
    with small_arrow_batches(downloads.sparkSession):
        return file_counts.agg(F.sum("files")).first()[0] or 0


def decoded(content: Column, charsets: Sequence[str]) -> Column:
    """Decode bytes with the first valid charset, returning a ``charset`` and ``body`` struct.

    Both fields are null if no charset is valid. Uses a UDF because Spark has no Korean charsets.
    """
    for charset in charsets:
        codecs.lookup(charset)

    def decode(data: bytes) -> tuple[str | None, str | None]:
        for charset in charsets:
            with suppress(UnicodeDecodeError):
                return charset, data.decode(charset)
        return None, None

    @F.arrow_udf("charset string, body string")
    def decode_batch(contents: pa.Array) -> pa.Array:
        result_type = pa.struct([("charset", pa.string()), ("body", pa.string())])
        return pa.array([decode(data) for data in contents.to_pylist()], result_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on the body.
    return decode_batch.asNondeterministic()(content)


def _path_fields() -> list[Column]:
    path_error = F.raise_error(
        F.concat("path", F.lit(" is not named like a report file"))
    )
    path = F.when(F.col("path").rlike(PATH_PATTERN), F.col("path")).otherwise(
        path_error
    )
    fields = {
        name: F.regexp_extract(path, PATH_PATTERN, group)
        for group, name in enumerate(PATH_FIELDS, start=1)
    }
    return [
        fields["source"].alias("source"),
        fields["report_id"].cast("bigint").alias("report_id"),
        F.url_decode(F.translate(fields["kind"], "~", "%")).alias("kind"),
        fields["meet"].cast("bigint").alias("meet"),
        fields["report_date"].cast("date").alias("report_date"),
        F.timestamp_micros(fields["fetched_at"].cast("bigint")).alias("fetched_at"),
    ]


def _decode_downloads(files: DataFrame, charsets: Sequence[str]) -> DataFrame:
    files = files.withColumn("decoded", decoded(F.col("content"), charsets))
    return files.select(*_path_fields(), "decoded.*")


def list_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of each file's ``path``, ``length`` and the metadata parsed from its path.

    Month folders are listed on the driver, and their files on the executors.
    """
    month_folders = [
        f"{source}/{month}"
        for source in subfolders(spark, folder)
        for month in subfolders(spark, f"{folder}/{source}")
    ]
    files = list_files(spark, folder, month_folders).filter(
        F.col("path").endswith(".txt")
    )
    return files.select("path", "length", *_path_fields())


def read_listed(
    listed: DataFrame, folder: str, charsets: Sequence[str] = CHARSETS
) -> DataFrame:
    """Read and decode the full content of each file in a materialized manifest."""
    return _decode_downloads(
        with_content(listed.select("path", "length"), folder), charsets
    )


def read_report_files(
    spark: SparkSession, folder: str, charsets: Sequence[str] = CHARSETS
) -> DataFrame:
    """Read and decode all downloads in a folder."""
    return read_listed(
        checkpoint_to_parquet(list_report_files(spark, folder)), folder, charsets
    )


def stream_report_files(
    spark: SparkSession,
    folder: str,
    charsets: Sequence[str] = CHARSETS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the downloads in a folder, picking up new files as they arrive."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    return _decode_downloads(
        reader.load(folder, "binaryFile", _FILE_SCHEMA, **_SCAN_OPTIONS), charsets
    )


def undecodable_files(downloads: DataFrame) -> DataFrame:
    """Return quarantine records for files that could not be decoded with any charset."""
    undecodable_df = downloads.filter(F.isnull("charset")).drop("charset", "body")
    return undecodable_df.withColumn("reason", F.lit("undecodable"))


def report_texts(downloads: DataFrame) -> DataFrame:
    """Extract each download's text and week, and flag whether the text was ``wrapped`` in HTML."""
    extracted_text = preformatted_text(F.col("body"))
    return downloads.select(
        *downloads.drop("fetched_at", "charset", "body").columns,
        week_round(F.col("report_date")).alias("round"),
        extracted_text.isNotNull().alias("wrapped"),
        F.coalesce(extracted_text, "body").alias("text"),
    )
