"""Check that follow mode runs each lookup, shuffle and aggregation only once per micro-batch."""

from datetime import timedelta

import pytest

from linewise.logs import shells, signals, yards
from linewise.logs.refresh import LineStore
from linewise.sinks.outputs import Outputs
from linewise.streaming.follow import _start_log_updates
from linewise.streaming.job import StreamJob
from linewise.streaming.pacing import throttle_answers
from tests.compare import assert_rows
from tests.feeds import append_lines


def whole_logs(outputs, rows):
    lines_df = outputs.spark.createDataFrame(
        rows, "log_id string, seq bigint, line string"
    )
    return LineStore(outputs, "lines").whole_logs(lines_df)


def test_first_batch_skips_index_join(spark):
    logs_df = whole_logs(Outputs(spark), [("a", 0, "x"), ("b", 0, "y")])

    assert_rows(logs_df, [("a", 0, "x"), ("b", 0, "y")])
    assert "Join" not in logs_df._jdf.queryExecution().simpleString()


def test_whole_logs_deduplicates_stored_and_new_lines(spark, tiny_blocks):
    outputs = Outputs(spark)
    log_a = [("a", -1, "w"), ("a", 0, None), ("a", 8, ""), ("a", 20, "x")]
    log_b = [("b", 0, "y")]
    late_row = ("a", 9, "z")
    null_key_rows = [(None, 0, "v"), ("b", None, "v")]

    assert_rows(
        whole_logs(outputs, [*log_a, *log_a, *log_b, *null_key_rows]), [*log_a, *log_b]
    )
    assert_rows(whole_logs(outputs, [late_row, log_a[2]]), [*log_a, late_row])
    assert_rows(
        whole_logs(outputs, [late_row, *null_key_rows]), [*log_a, late_row, *log_b]
    )
    assert_rows(whole_logs(outputs, []), [])


@pytest.mark.parametrize(
    ("kind", "summarize", "step"),
    [
        (yards.YARD, yards.summarize, yards.read_preambles),
        (signals.SIGNAL, signals.summarize, signals.summarize),
        (shells.SHELL, shells.summarize, shells.directory_totals),
    ],
    ids=["yard", "signal", "shell"],
)
def test_analysis_reuses_exchanges_in_every_batch(
    spark, feed, tiny_blocks, kind, summarize, step
):
    plans = []

    def summarize_spy(logs_df):
        (step_df := step(logs_df)).collect()
        plans.append(step_df._jdf.queryExecution().simpleString())
        return summarize(logs_df)

    with StreamJob(spark) as job:
        _start_log_updates(job, feed.stream(), kind, summarize_spy)
        # Each batch must span two blocks, or Spark would optimize away the cross-block steps.
        for first_seq in (5, 19):
            append_lines(feed, first_seq, "$ cd a", "[A]", "", "4 f")
            job.catch_up()

    assert ["ReusedExchange" in plan for plan in plans] == [True, True]


def test_check_for_due_answers_does_not_shuffle(spark, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []
    original_is_empty = dataframe_cls.isEmpty

    def is_empty_spy(self):
        plans.append(self._jdf.queryExecution().simpleString())
        return original_is_empty(self)

    monkeypatch.setattr(dataframe_cls, "isEmpty", is_empty_spy)
    with StreamJob(spark) as job:
        throttle_answers(
            job, {"busy": timedelta(days=10_000), "idle": timedelta(days=20_000)}
        )
        for answer_a, answer_b in [("1", "2"), ("", None)]:
            rows = [("a", "busy", answer_a), ("b", "busy", answer_b)]
            job.answers.upsert(spark.createDataFrame(rows, job.answers.schema))
        job.catch_up()

    assert_rows(job.outputs.answers.read(), [("a", "busy", "")])
    assert plans and not any("Exchange" in plan for plan in plans)
