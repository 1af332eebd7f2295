"""Tests that maintenance shuffles full start rows only in packed blocks. Uses synthetic data."""

import pytest

from furlong.operators import identities
from furlong.sources.store import Store
from tests.compare import shuffle_column_counts


@pytest.fixture
def tables(spark, odd_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return Store(spark, odd_dir)


def test_identify_horses_uses_single_shuffle(tables, store):
    register_df = store.write(
        "register", identities.build_horse_register(tables.read("horse_snapshots"))
    )
    assert shuffle_column_counts(
        identities.identify_horses(tables.read("race_starts"), register_df)
    ) == [4]
