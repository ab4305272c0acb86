"""Test that per-log summaries are written in few tasks and joined without a broadcast."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linewise.logs.amounts import AMOUNT
from linewise.plans.amounts import stream_reordered_top_segments
from linewise.session import settings
from linewise.sources.tables import LINE_SCHEMA, table_path
from linewise.streaming.job import StreamJob
from linewise.streaming.lines import SummaryTable
from tests.feeds import BASE_TIME


def test_summaries_are_written_in_at_most_one_task_per_core(spark, tmp_path):
    agg_exprs = [
        F.max("id").alias("largest_total"),
        F.sum("id").alias("top_three_total"),
    ]
    summary_df = (
        spark.range(1000)
        .groupBy(col("id").cast("string").alias("log_id"))
        .agg(*agg_exprs)
    )
    job = StreamJob(spark, str(tmp_path))
    summaries = SummaryTable(job, AMOUNT, summary_df.schema)
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        summaries.upsert(summary_df)

    assert sorted(summaries.table.read().collect()) == sorted(summary_df.collect())
    assert job.answers.read().count() == 2000
    for table_name in ("amount_summaries", "answers"):
        n_files = len(list(tmp_path.glob(f"{table_name}/*/part-*")))
        assert 0 < n_files <= spark.sparkContext.defaultParallelism


def test_reordered_summaries_are_not_broadcast(spark, tmp_path):
    texts = {("a", 0): "5", ("a", 1): "", ("a", 2): "7", ("a", 4): "9", ("b", 1): "3"}
    lines_df = spark.createDataFrame(
        [(*key, text, BASE_TIME) for key, text in texts.items()], LINE_SCHEMA
    )
    lines_df.write.parquet(table_path(str(tmp_path), AMOUNT.table))

    result_df = stream_reordered_top_segments(spark, str(tmp_path))

    assert sorted(result_df.collect()) == [
        ("a", 3, 1, 2, 7, 12),
        ("b", 0, 1, 0, None, None),
    ]
    assert "Broadcast" not in result_df._jdf.queryExecution().simpleString()
