"""Check that old files, early timestamps, hidden files and late lines are not silently dropped."""

import gzip
import os
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from linewise.logs import records
from linewise.logs.analysis import analyse_folder, ingest_folder
from linewise.plans.record_streams import merge_streams, stream_running_totals
from linewise.sinks.outputs import Outputs
from linewise.sinks.tables import AppendTable
from linewise.sources.replay import Replay, slice_number
from linewise.sources.tables import SCHEMAS, read_table, table_path
from linewise.sources.text_files import read_numbered_lines
from linewise.streaming.amounts import keep_segments
from linewise.streaming.backfill import Backfill
from linewise.streaming.files import watch_folder
from linewise.streaming.job import StreamJob
from linewise.streaming.records import append_matches
from tests.compare import assert_rows, rows_of
from tests.feeds import append_lines


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (stream_running_totals, [("k", 111, 3)]),
        (merge_streams, [("k", value, None) for value in ("1", "10", "100")]),
    ],
)
def test_file_with_old_mtime_is_processed_exactly_once_after_restart(
    spark, tmp_path, job, expected
):
    table_dir = tmp_path / "topic_records.parquet"
    table_dir.mkdir()

    def write_records(value):
        columns = {
            "topic": ["amounts", "items_b"],
            "rec_key": ["k"] * 2,
            "rec_value": [value] * 2,
        }
        pq.write_table(pa.table(columns), table_dir / f"{value}.parquet")

    write_records("1")
    job(spark, str(tmp_path), str(tmp_path / "out"))
    write_records("10")
    os.utime(table_dir / "10.parquet", (1, 1))
    write_records("100")
    assert_rows(job(spark, str(tmp_path), str(tmp_path / "out")), expected)


@pytest.mark.parametrize("ids", [["a_id", "b_id"], ["a_id", "b_id", "c_id"]])
def test_stream_joins_keep_records_at_or_before_unix_epoch(spark, tmp_path, ids):
    topics = AppendTable(spark, str(tmp_path), SCHEMAS["topic_records"])
    join_window = timedelta(seconds=1)
    with StreamJob(spark, state_partitions=1) as job:
        matches = append_matches(job, topics.stream(), ids, join_window)
        for year in (1, 1969, 1970, 2024):
            rows = [
                (year, f"items_{side}", "k", "v", datetime(year, 1, 1), None)
                for side in "abc"
            ]
            topics.append(spark.createDataFrame(rows, topics.schema))
            job.catch_up()
    expected = rows_of(records.match_items(topics.read(), ids, join_window))
    assert len(expected) == 4
    assert_rows(matches.read(), expected)


@pytest.mark.parametrize("limit", [1, 1000])
def test_compressed_file_yields_same_lines_for_any_size_limit(spark, tmp_path, limit):
    # The last byte is deliberately invalid UTF-8.
    (tmp_path / "a b.gz").write_bytes(gzip.compress("\ufeff1\r\n2".encode() + b"\xff"))
    lines_df = read_numbered_lines(spark, str(tmp_path), limit)
    assert_rows(lines_df, [("a b.gz", "", 0, "\ufeff1"), ("a b.gz", "", 1, "2\ufffd")])


def watch_once(folder, rules, outputs):
    with StreamJob(outputs.spark, outputs.folder) as job:
        watch_folder(job, folder, rules)
        job.catch_up()


@pytest.fixture
def untidy_folder(tmp_path):
    files = {
        "amount/a": "1",
        "amount/empty": "",
        "amount/_b": "2",
        ".c": "3",
        "me%20mo/empty": "",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    return str(tmp_path / "in")


HIDDEN_FILE_ROWS = [
    ("amount", "_b", None, None, "hidden name"),
    ("", ".c", None, None, "hidden name"),
]


@pytest.mark.parametrize("run", [analyse_folder, watch_once])
def test_hidden_files_and_empty_files_of_unknown_kind_are_quarantined(
    spark, odd_dir, untidy_folder, run
):
    outputs = Outputs(spark)
    run(untidy_folder, read_table(spark, odd_dir, "score_rules"), outputs)
    unknown_kind_row = ("me mo", "empty", None, None, "unknown kind")
    assert_rows(outputs.quarantine.read(), [*HIDDEN_FILE_ROWS, unknown_kind_row])


def test_ingest_quarantines_hidden_files(spark, untidy_folder):
    outputs = Outputs(spark)
    ingest_folder(untidy_folder, outputs)
    assert_rows(outputs.quarantine.read(), HIDDEN_FILE_ROWS)


def test_ordered_job_writes_late_line_to_discarded_table(spark, feed):
    with StreamJob(spark) as job:
        keep_segments(job, feed.stream())
        for seq in (5, 2):
            append_lines(feed, seq, "7")
            job.catch_up()
    discarded = job.outputs.table(
        "discarded/segments", "log_id string, seq bigint, line string"
    )
    assert_rows(discarded.read(), [("log", 2, "7")])


def test_replay_supports_thousands_of_slices(spark):
    df = spark.range(20_000)
    slice_numbers = rows_of(df.select(slice_number(df, col("id"), 5000)))
    slice_sizes = Counter(slice_numbers)
    assert (
        slice_numbers == sorted(slice_numbers)
        and len(slice_sizes) == 5000
        and max(slice_sizes.values()) <= 5
    )


def test_replay_writes_one_file_per_slice(spark, tmp_path):
    Replay(spark.range(600).repartition(10), col("id"), str(tmp_path), 6)
    assert len(list(tmp_path.glob("waiting/*/*.parquet"))) == 6


def test_rows_with_equal_seq_are_balanced_across_slices(spark, tmp_path, tiny_blocks):
    lines_df = spark.range(900).selectExpr("string(id) AS log_id", "0L AS seq")
    lines_df.write.parquet(table_path(str(tmp_path), "signal_lines"))
    job = Backfill(spark, str(tmp_path), {"signal_lines": "seq"})
    slices = spark.read.parquet(
        job.outputs.path("replays/signal_lines/waiting")
    ).groupBy("slice")
    assert all(200 < size < 400 for _, size in rows_of(slices.count()))
