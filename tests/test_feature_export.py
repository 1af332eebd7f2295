"""Test the feature table export with synthetic input tables."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq

from furlong.plans import datasets
from furlong.sources.store import Store
from tests.compare import assert_tables_equal


def test_feature_table_export_is_complete_and_gzipped(spark, odd_dir, store):
    features_df = datasets.extract_to_features(spark, odd_dir, store.path)
    files = list(Path(store.latest("feature_table").path).glob("part-*"))
    assert files and all(
        gzip.decompress(file.read_bytes()).startswith(b"id,") for file in files
    )
    assert_tables_equal(store.read("feature_table", features_df.schema), features_df)


def test_stored_feature_table_uses_zstd_compression(spark, odd_dir, store):
    datasets.write_features(datasets.read_extract(Store(spark, odd_dir)), store)
    files = Path(store.latest("start_features").path).rglob("part-*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
