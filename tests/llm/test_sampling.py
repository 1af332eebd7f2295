"""Tests for size-bounded stratified sampling of labelled rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from furlong.llm.sampling import sample_per_class


@pytest.fixture
def rows(spark):
    """Return two classes of 200 distinct texts, plus 20,000 copies of another text in the first."""
    text_id = F.least("id", F.lit(400))
    return (
        spark.range(20_400)
        .select(text_id.cast("string"), text_id % 2)
        .toDF("text", "lang")
    )


def test_large_duplicate_group_does_not_dominate_class_sample(rows):
    sample = sample_per_class(rows, "lang", 100).collect()
    assert Counter((row.lang, row.class_size) for row in sample) == {
        (0, 20_200): 50,
        (1, 200): 50,
    }
    assert len({row.text for row in sample}) == 100


def test_sample_does_not_depend_on_partitioning(rows):
    samples = [
        sample_per_class(rows.repartition(n), "lang", 30).collect() for n in (1, 7)
    ]
    assert sorted(samples[0]) == sorted(samples[1])


def test_raises_when_class_count_exceeds_sample_size(rows):
    with pytest.raises(ValueError, match="cannot hold every text"):
        sample_per_class(rows, "text", 100)
