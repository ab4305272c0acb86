"""Tests for folder-backed topics."""

from functools import partial

from linewise.session import run_concurrently
from linewise.sources.topics import FolderTopics, lines_to_records, records_to_lines
from linewise.streaming.job import StreamJob
from tests.compare import assert_rows


def test_topics_are_stored_as_parquet_and_support_concurrent_publishers(
    spark, tmp_path
):
    topics = FolderTopics(spark, str(tmp_path))
    lines = [
        ("log", kind, seq, "4") for kind in ("amount", "amounts") for seq in range(2)
    ]

    def publish(line):
        line_df = spark.createDataFrame([line], ["log_id", "kind", "seq", "line"])
        topics.publish(lines_to_records(line_df))

    with StreamJob(spark) as job:
        received_table = job.append(
            "received", records_to_lines(topics.consume("lines-amount"))
        )
        run_concurrently(spark, [partial(publish, line) for line in lines])
        job.catch_up()
    assert_rows(received_table.read(), lines[:2])
    assert_rows(records_to_lines(spark.read.parquet(f"{tmp_path}/*")), lines)
    assert not list(tmp_path.glob("commit=*"))
