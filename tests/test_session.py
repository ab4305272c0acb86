"""Test working directory selection and that jobs restore the session state."""

from types import SimpleNamespace

import pytest

from linewise.plans.record_streams import stream_running_totals
from linewise.session import new_folder, settings


def mock_cluster_session(**conf):
    """Return a mock SparkSession with a YARN master and the given config."""
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    spark = mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_folder(spark, "outputs").startswith("hdfs:///shared/linewise/outputs-")


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(mock_cluster_session(), "outputs")


def test_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "1", "spark.linewise.blockSize": "2"}
    with pytest.raises(KeyError), settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_backfill_stops_queries_and_restores_settings(spark, odd_dir):
    original_conf = spark.conf.getAll
    stream_running_totals(spark, odd_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active
