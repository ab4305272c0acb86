"""Tests for live streaming: intervals, parameters, late data, state size and file pruning."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linewise.logs.parameters import Parameters
from linewise.logs.refresh import SegmentStore
from linewise.plans.feeds import follow_line_tables
from linewise.plans.shells import stream_hierarchy_usage
from linewise.plans.yards import stream_replay_transfers
from linewise.sinks.groups import GroupStore
from linewise.sinks.outputs import Outputs
from linewise.sinks.tables import AppendTable
from linewise.sources.tables import LINE_KINDS, SCHEMAS, read_table, table_path
from linewise.streaming import records, shells, tallies
from linewise.streaming.backfill import Backfill
from linewise.streaming.follow import follow_lines
from linewise.streaming.job import StreamJob
from linewise.streaming.pacing import throttle_answers
from linewise.streaming.processor import keyed_processor
from linewise.streaming.reorder import release_in_order
from tests.brute_force import compute_labelled_answers
from tests.compare import assert_rows, rows_of
from tests.feeds import append_lines, wait_until


def test_follow_line_tables_converges_to_batch_answers(spark, data_dir):
    assert_rows(follow_line_tables(spark, data_dir), compute_labelled_answers(data_dir))


def test_backfill_in_arrival_order_converges_to_batch_answers(
    spark, odd_dir, tiny_blocks
):
    with Backfill(
        spark, odd_dir, {f"{kind}_lines": "ts" for kind in LINE_KINDS}
    ) as job:
        answers = follow_lines(
            job, job.streams, read_table(spark, odd_dir, "score_rules")
        )
        job.run()
    assert_rows(answers.read(), compute_labelled_answers(odd_dir))


def test_live_run_processes_late_lines_and_retracts_answers(spark, odd_dir, tmp_path):
    def write_lines(kind, **lines):
        seqs = [int(name.removeprefix("at")) for name in lines]
        table = pa.table(
            {"log_id": [kind] * len(lines), "seq": seqs, "line": [*lines.values()]}
        )
        pq.write_table(table, tmp_path / "draft")
        (tmp_path / "draft").rename(
            tmp_path / f"{kind}_lines.parquet" / f"{seqs[0]}.parquet"
        )

    for kind in LINE_KINDS:
        (tmp_path / f"{kind}_lines.parquet").mkdir()
    rules_df = read_table(spark, odd_dir, "score_rules")
    rules_df.write.parquet(table_path(str(tmp_path), "score_rules"))
    outputs = Outputs(spark)
    parameters = Parameters((1, 2), (3, 4), 10, 30, 10)
    job_args = spark, str(tmp_path), outputs.folder, parameters

    def read_answers():
        return dict(rows_of(outputs.answers.read().drop("log_id")))

    initial_answers = {
        "day1part1": "12",
        "day1part2": "13",
        "day6part1": "3",
        "day6part2": "4",
    }
    initial_answers |= {"day7part1": "9", "day7part2": "9"}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(follow_line_tables, *job_args, live=True)
        try:
            write_lines("amount", at0="5", at2="7", at3="", at4="1", at5="x")
            write_lines("signal", at0="ab", at2="cd")
            wait_until(lambda: future.done() or len(read_answers()) == 4)
            write_lines("shell", at0="$ cd /", at1="16 a", at2="$ cd d", at4="9 b")
            wait_until(lambda: future.done() or read_answers() == initial_answers)
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
        future.result()

    write_lines("amount", at1="")
    write_lines("signal", at1="bbcc")
    write_lines("shell", at3="$ cd ..")
    follow_line_tables(*job_args)
    assert read_answers() == {
        "day1part1": "7",
        "day1part2": "12",
        "day7part1": "0",
        "day7part2": "25",
    }
    assert_rows(outputs.quarantine.read(), [("amount", "amount", 5, "x", "format")])


@pytest.mark.parametrize(
    ("job", "number", "seconds"),
    [(stream_replay_transfers, 5, [3]), (stream_hierarchy_usage, 7, [1, 5])],
)
def test_answers_are_published_by_timers(
    spark, odd_dir, monkeypatch, job, number, seconds
):
    original_every = StreamJob.every
    intervals = []
    outputs = Outputs(spark)

    def every_spy(self, name, interval, action):
        intervals.append(interval.total_seconds())
        original_every(self, name, interval, action)

    monkeypatch.setattr(StreamJob, "every", every_spy)
    job(spark, odd_dir, outputs.folder)
    assert intervals == seconds
    expected = [
        row
        for row in compute_labelled_answers(odd_dir)
        if row[1].startswith(f"day{number}")
    ]
    assert_rows(outputs.answers.read(), expected)


def test_answers_are_throttled_per_label(spark):
    with StreamJob(spark) as job:
        throttle_answers(
            job, {"soon": timedelta(milliseconds=300), "later": timedelta(days=10_000)}
        )
        wait_until(lambda: all(query.lastProgress for query in job.queries.values()))
        rows = [("log", "soon", "1"), ("log", "later", "2")]
        job.answers.upsert(spark.createDataFrame(rows, job.answers.schema))
        wait_until(job.outputs.answers.versions)
        assert_rows(job.outputs.answers.read(), rows[:1])
        job.catch_up()
    assert_rows(job.outputs.answers.read(), rows)


def test_nested_key_is_retracted_and_reinserted(spark, tmp_path):
    topics = AppendTable(spark, str(tmp_path), SCHEMAS["topic_records"])
    a_in_b = ("k", 1, 2, "a_in_b")
    b_in_a = ("k", 3, 2, "b_in_a")
    steps = [("ax by", []), ("bx", [a_in_b]), ("az", []), ("ay", [b_in_a])]
    with StreamJob(spark, state_partitions=1) as job:
        nested_keys = records.keep_nested_keys(job, topics.stream())
        for items, expected in steps:
            rows = [
                (0, f"items_{side}", "k", item, None, None)
                for side, item in items.split()
            ]
            topics.append(spark.createDataFrame(rows, topics.schema))
            job.catch_up()
            assert_rows(nested_keys.read(), expected)


def read_state_store(job, query_name):
    return job.spark.read.format("statestore").load(
        job.outputs.path(f"checkpoints/{query_name}")
    )


def test_released_lines_are_evicted_from_state(spark, feed, tiny_blocks):
    with StreamJob(spark, state_partitions=1) as job:
        released = release_in_order(job, feed.stream())
        for first_seq in (35, 0):
            append_lines(feed, first_seq, *["x" * 100] * 35)
            job.catch_up()
    assert released.read().count() == 70
    for query_name in ("block_ordered_lines", "released_lines"):
        state_sizes = [
            len(row.value.groupState.state)
            for row in read_state_store(job, query_name).collect()
        ]
        assert len(state_sizes) <= 10 and max(state_sizes) < 100


def test_deduplication_uses_one_state_row_per_block(spark, feed):
    with StreamJob(spark, state_partitions=1) as job:
        counts = tallies.keep_pair_counts(job, feed.stream())
        for first_seq in (100, 0):
            append_lines(feed, first_seq, *["1-4,2-3"] * 200)
            job.catch_up()
    assert_rows(counts.read(), [("log", 300, 300, 300)])
    assert read_state_store(job, "range_seen").count() == 1


def test_keyed_processor_preserves_exact_values_and_nulls(spark, tmp_path):
    rows = [("k", 1, 2**53 + 1, None), ("k", 2, None, 0.5)]
    table = AppendTable(
        spark, str(tmp_path), "key string, at int, big bigint, real double"
    )
    table.append(spark.createDataFrame(rows, table.schema))

    def describe_row(state, row):
        return state, [(row.big, repr(row[1:]))]

    with StreamJob(spark, state_partitions=1) as job:
        schema = "big bigint, seen string"
        processed_df = keyed_processor(
            table.stream(), ["key"], "at", len, describe_row, schema
        )
        output_table = job.append("described", processed_df)
        job.catch_up()
    assert_rows(output_table.read(), [("k", row[2], repr(row[2:])) for row in rows])


@pytest.fixture
def logs_read(spark, monkeypatch):
    """Record the log IDs in the files scanned by each ``GroupStore.read`` call."""
    original_read = GroupStore.read
    log_ids_per_read = []

    def read_spy(self, only):
        df = original_read(self, only)
        files = [file for file in df.inputFiles() if "/rows/" in file]
        log_ids_per_read.append(
            set(rows_of(spark.read.schema("log_id string").parquet(*files)))
        )
        return df

    monkeypatch.setattr(GroupStore, "read", read_spy)
    return log_ids_per_read


def test_load_reads_only_files_of_affected_blocks(spark, logs_read):
    store = SegmentStore(Outputs(spark))
    for week, log_id in enumerate("abcb", start=1):
        lines_df = spark.createDataFrame(
            [(log_id, week, "4")], ["log_id", "seq", "line"]
        )
        store.load(lines_df, date.fromordinal(738_000 + week))
    assert logs_read == [set(), set(), set(), {("b",)}]
    assert store.revisions.read_last().first().largest_total == 8


def test_usage_reads_only_totals_of_changed_logs(spark, feed, logs_read):
    with StreamJob(spark, state_partitions=1) as job:
        usage = shells.keep_usage(job, feed.stream())
        for first_seq, log_id in [(0, "a"), (0, "b"), (2, "a")]:
            append_lines(feed, first_seq, "$ cd /", "4 f", log_id=log_id)
            job.catch_up()
    assert logs_read == [set(), set(), {("a",)}]
    assert_rows(usage.read(), [("a", 12, 4), ("b", 4, 4)])
