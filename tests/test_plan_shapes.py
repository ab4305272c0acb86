"""Test that physical plans are suitable for large and skewed inputs."""

import re

import pytest
from pyspark.sql.functions import col, concat, lit, spark_partition_id, substring

from linewise.logs import amounts, shells
from linewise.logs.kind import LINE_ORDERING
from linewise.operators import hierarchy, segments, symbols
from linewise.operators.blocks import BLOCK_SIZE_SETTING
from linewise.operators.joins import hash_salt, salted_join
from linewise.plans.catalog import JOBS
from linewise.session import settings

# Disable AQE and automatic broadcast joins so small inputs get the same plans as large ones.
LARGE_INPUT_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(spark, sample_dir):
    with settings(
        spark, {**LARGE_INPUT_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield lambda name: JOBS[name](
            spark, sample_dir
        )._jdf.queryExecution().simpleString()


@pytest.mark.parametrize(
    "name", ["segment_by_delimiter", "resolve_paths", "hierarchy_rollup"]
)
def test_lines_are_scanned_once_and_shuffled_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1
    assert "ReadSchema: struct<log_id:string,seq:bigint,line:string>" in plan


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [("final_inventory", 2), ("transfer_shortfalls", 2), ("audit_log_order", 7)],
)
def test_plans_have_no_redundant_scans(plan_of, name, n_scans):
    assert plan_of(name).count("FileScan") == n_scans


@pytest.mark.parametrize(
    "name",
    [
        "interval_conflicts",
        "time_band_join",
        "multiway_band_join",
        "duplicate_directories",
    ],
)
def test_joins_are_equi_joins_on_salted_or_bucketed_keys(plan_of, name):
    plan = plan_of(name)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert re.search(r"SortMergeJoin \[[^]]*(_salt|_bucket)", plan)


def test_sizes_are_aggregated_before_paths_are_built(plan_of):
    downstream_plan, _, upstream_plan = plan_of("hierarchy_rollup").partition(
        "arrays_zip"
    )
    assert "Window" in upstream_plan and "Window" not in downstream_plan


def test_topic_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(topic,items_a)" in plan_of("sliding_time_reduce")


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("top_k"))


OPERATORS = {
    "segments": lambda df: segments.segment_by_delimiter(
        amounts.parse_entries(df), LINE_ORDERING
    ),
    "paths": lambda df: hierarchy.with_current_path(
        shells.parse_events(df), LINE_ORDERING
    ),
    "tiles": lambda df: symbols.tile_text(df, LINE_ORDERING, "line", overlap=3),
    "lookup": lambda df: salted_join(
        df, df.groupBy("log_id").count(), ["log_id"], hash_salt("seq")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_single_log_is_balanced_across_all_partitions(spark, name):
    lines_df = spark.range(20_000).select(
        substring(concat(lit("log"), "id"), 1, 3).alias("log_id"),
        col("id").alias("seq"),
        col("id").cast("string").alias("line"),
    )
    with settings(spark, {**LARGE_INPUT_CONF, BLOCK_SIZE_SETTING: "100"}):
        partition_sizes = (
            OPERATORS[name](lines_df).groupBy(spark_partition_id()).count().collect()
        )

    counts = [row["count"] for row in partition_sizes]
    assert len(counts) == 4 and max(counts) < 0.35 * sum(counts)
