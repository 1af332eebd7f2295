"""Shared configuration fixtures for the corpus tests."""

import pytest

from furlong.llm.frames import BATCH_BYTES_SETTING


@pytest.fixture
def small_batches(configure) -> None:
    """Reduce batch sizes so a small corpus spans many batches and buckets, like a large one."""
    configure(
        {BATCH_BYTES_SETTING: 4096, "spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    )
