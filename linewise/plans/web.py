"""Jobs that apply the shared operators to web data: user activity and crawled pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    concat,
    desc,
    length,
    lit,
    size,
    zeroifnull,
)

from linewise.functions.paths import ROOT, url_components
from linewise.logs import activity
from linewise.operators.hierarchy import rollup_paths
from linewise.operators.ranking import top_k_overall
from linewise.sources.tables import read_table

TOP_SEGMENTS_LIMIT = 3
DISTINCT_RUN_LENGTHS = (4, 5)


def top_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-value segments of user activity between sign-ups."""
    segments_df = activity.sum_event_segments(
        read_table(spark, data_dir, "events"), "signup"
    )
    sort_order = [desc("cents"), asc("user_id"), asc("segment")]
    return top_k_overall(segments_df, sort_order, TOP_SEGMENTS_LIMIT)


def first_distinct_event_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's first runs of 4 and of 5 consecutive events with distinct types."""
    return activity.find_first_distinct_runs(
        read_table(spark, data_dir, "events"), DISTINCT_RUN_LENGTHS
    )


def activity_span_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between each user's view and purchase date ranges."""
    return activity.compare_spans(
        read_table(spark, data_dir, "events"), "view", "purchase"
    )


def url_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up page sizes, in code points, over the hierarchy of hosts and URL paths."""
    pages_df = read_table(spark, data_dir, "pages").withColumn(
        "parts", url_components(col("url"))
    )
    valid_pages_df = pages_df.filter(col("parts").isNotNull())
    return rollup_paths(
        valid_pages_df, [], col("parts"), zeroifnull(length("html"))
    ).select(
        concat(lit(ROOT), array_join("path", "/")).alias("node_path"),
        size("path").alias("depth"),
        "total",
        col("n_leaves").alias("n_pages"),
    )
