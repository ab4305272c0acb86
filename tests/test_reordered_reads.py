"""Test that the reordered top segments job counts lines and finds full blocks without a rescan."""

from datetime import timedelta

from linewise.operators.blocks import BLOCK_SIZE_SETTING
from linewise.plans.amounts import stream_reordered_top_segments
from linewise.session import settings
from linewise.sources.tables import LINE_SCHEMA, table_path
from linewise.streaming.job import StreamJob
from tests.compare import assert_rows
from tests.feeds import BASE_TIME


def ingest_lines(spark, input_dir, lines):
    rows = [(*line, BASE_TIME + timedelta(seconds=i)) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(
        table_path(str(input_dir), "amount_lines")
    )
    return stream_reordered_top_segments(spark, str(input_dir))


def test_counts_and_block_boundaries_do_not_rescan_lines(spark, tmp_path, monkeypatch):
    original_stop, rows_read = StreamJob.stop, {}

    def record_metrics_and_stop(self):
        for name, query in self.queries.items():
            rows_read[name] = sum(
                progress.numInputRows for progress in query.recentProgress
            )
        original_stop(self)

    monkeypatch.setattr(StreamJob, "stop", record_metrics_and_stop)
    result_df = ingest_lines(spark, tmp_path, [("log", seq, "1") for seq in range(500)])

    assert_rows(result_df, [("log", 500, 0, 1, 500, 500)])
    assert rows_read["opened_blocks"] == 0
    assert rows_read["released_counts"] < 10


def test_out_of_order_and_malformed_lines_are_counted_as_released_or_buffered(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    lines = [
        *[("late", seq, "2") for seq in (6, 5, 4, 3, 1, 1, 0, 9)],
        ("rejected", 0, None),
        ("rejected", 1, "x"),
        ("rejected", None, "3"),
        ("empty", 0, ""),
        ("headless", -1, "4"),
        ("headless", 1, "4"),
        (None, 0, "5"),
        *[("late", seq, "2") for seq in (0, 2)],
    ]
    with settings(spark, {BLOCK_SIZE_SETTING: "3"}):
        result_df = ingest_lines(spark, tmp_path, lines)

    expected = [
        ("late", 7, 1, 1, 14, 14),
        ("rejected", 2, 0, 0, None, None),
        ("empty", 1, 0, 0, None, None),
        ("headless", 0, 2, 0, None, None),
    ]
    assert_rows(result_df, expected)
