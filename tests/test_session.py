"""Tests for session helpers, which must not fall back to node-local defaults on a cluster."""

from unittest.mock import Mock

import pytest

from furlong.session import (
    CHECKPOINT_SETTING,
    Scratch,
    run_concurrently,
    configured,
    new_scratch_path,
)
from furlong.sources import filesystem
from furlong.sources.database import configured_database


def cluster(master: str, conf: dict[str, str]) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = cluster("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session).startswith("hdfs:///shared/furlong-")
    assert new_scratch_path(session) != new_scratch_path(session)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir_and_jdbc_url(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(cluster(master, {}))
    with pytest.raises(RuntimeError, match="jdbc.url"), configured_database(
        cluster(master, {})
    ):
        pass


def test_run_concurrently_preserves_result_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        actions = [
            spark.range(3).count,
            lambda: sc.getLocalProperty("spark.jobGroup.id"),
        ]
        assert run_concurrently(spark, actions) == [3, "nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        (file,) = scratch.table(spark.range(3).coalesce(1)).inputFiles()
        assert filesystem.exists(spark, file)
    assert not filesystem.exists(spark, file)


def test_temporary_config_supports_nesting_and_preserves_user_settings(
    spark, configure
):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    user_key = "spark.sql.maxMetadataStringLength"
    configure({user_key: "77"})
    with configured(spark, {unset_key: "5", user_key: "99"}):
        with configured(spark, {unset_key: "5"}):
            pass
        assert (spark.conf.get(unset_key), spark.conf.get(user_key)) == ("5", "77")
    assert (spark.conf.get(unset_key), spark.conf.get(user_key)) == ("0", "77")
