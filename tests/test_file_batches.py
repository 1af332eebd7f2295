"""Test that Python workers process report files in batches of at most a few megabytes."""

import pyarrow as pa
from pyspark.sql import functions as F

from furlong.sources.report_files import save_report_files


def test_files_are_encoded_in_small_batches(spark, tmp_path):
    @F.arrow_udf("binary")
    def encode_batch_size(bodies: pa.Array) -> pa.Array:
        return pa.array([str(bodies.nbytes).encode()] * len(bodies))

    # Synthetic downloads of 100 kB each.
    downloads_df = spark.range(300, numPartitions=1).selectExpr(
        "'race_reports' AS source",
        "id AS report_id",
        "'race' AS kind",
        "1L AS meet",
        "date'2020-01-04' AS report_date",
        "timestamp'2020-01-05' AS fetched_at",
        "repeat(string(id % 10), 100000) AS body",
    )
    assert (
        save_report_files(downloads_df, str(tmp_path), encode_batch_size("body")) == 300
    )
    assert max(int(file.read_text()) for file in tmp_path.rglob("*.txt")) < 3_000_000
