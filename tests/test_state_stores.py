"""Test that backfills do not add state stores as input grows; every task reports their metrics."""

import pytest
from pyspark.sql.streaming import DataStreamWriter

from linewise.folders import Folder
from linewise.plans.catalog import JOBS
from linewise.session import settings

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class QueryStartIntercepted(Exception):
    """Raised to abort a job at its first query and report how many state stores it would use."""


@pytest.mark.parametrize(
    "name",
    [
        "stream_result_changelog",
        "stream_multiway_band_join",
        "stream_reordered_top_segments",
        "stream_time_band_join",
        "stream_running_min_filter",
        "stream_sliding_reduce",
        "stream_drop_late",
        "follow_line_tables",
        "stage_through",
        "stream_hierarchy_usage",
        "stream_segments",
    ],
)
def test_state_store_count_does_not_grow_with_input_size(
    spark, empty_dir, monkeypatch, name
):
    def intercept_start(*_, **__):
        raise QueryStartIntercepted(spark.conf.get(SHUFFLE_PARTITIONS_KEY))

    monkeypatch.setattr(Folder, "size", lambda _: 1 << 30)
    monkeypatch.setattr(DataStreamWriter, "start", intercept_start)
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "200"}), pytest.raises(
        QueryStartIntercepted, match=r"\A8\Z"
    ):
        JOBS[name](spark, empty_dir)
