"""Tests for intermediate result storage and temporary session settings."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tillwise import workspace
from tillwise.errors import ConfigurationError
from tillwise.session import default_settings, run_concurrently


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    """Return a mock SparkSession with a fake cluster master URL."""
    spark_context = Mock(
        master="spark://cluster.example.org:7077", getCheckpointDir=lambda: None
    )
    return Mock(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_shared_folder():
    session = mock_cluster_session({workspace.SHARED_FOLDER_SETTING: "hdfs:///shared"})
    workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_shared_folder_raises_configuration_error():
    with pytest.raises(ConfigurationError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(mock_cluster_session({}))


def test_staged_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    shared_folder = Path(urlparse(workspace.get_shared_folder(spark)).path)
    with workspace.staged(spark, spark.range(3)) as df:
        files = [Path(urlparse(file).path) for file in df.inputFiles()]
        assert df.count() == 3 and all(
            file.is_relative_to(shared_folder) for file in files
        )
    assert not any(file.exists() for file in files)


def test_cached_unpersists_on_exit(spark):
    with workspace.cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
