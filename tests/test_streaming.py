"""Test streaming jobs with crashes, restarts, redelivery, out-of-order data and idle sources."""

import random
import time
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linewise.plans import (
    amounts,
    packs_sql,
    ranges_sql,
    record_streams,
    record_streams_sql,
    records_sql,
    rounds_sql,
    shells,
    shells_sql,
    signals,
    yards,
)
from linewise.plans.feeds import stream_result_changelog
from linewise.sinks.tables import AppendTable
from linewise.sources.tables import SCHEMAS, read_table, table_path
from linewise.streaming import records, tallies
from linewise.streaming.amounts import keep_segments, stage_segments, summarize_stage
from linewise.streaming.job import StreamJob
from linewise.streaming.processor import keyed_processor
from linewise.streaming.reorder import release_in_order
from linewise.streaming.yards import snapshot_heights
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows, rows_of
from tests.feeds import BASE_TIME, append_lines
from tests.test_plans_against_sql import EXPECTED


@pytest.fixture
def after_a_crash(spark, odd_dir, tiny_blocks, tmp_path, monkeypatch):
    """Crash a job after a later micro-batch is written but before it is committed, then rerun it."""

    def run(job):
        original_for_each_batch = StreamJob.for_each_batch

        def failing_for_each_batch(self, name, stream_df, batch_fn, *args, **kwargs):
            def write_then_fail(batch_df, batch_id):
                n_commits_before = len(list(tmp_path.glob("**/commit=*")))
                batch_fn(batch_df, batch_id)
                if (
                    batch_id > 0
                    and len(list(tmp_path.glob("**/commit=*"))) > n_commits_before
                ):
                    raise RuntimeError("power cut")

            original_for_each_batch(
                self, name, stream_df, write_then_fail, *args, **kwargs
            )

        with monkeypatch.context() as patch:
            patch.setattr(StreamJob, "for_each_batch", failing_for_each_batch)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(spark, odd_dir, str(tmp_path))
        return job(spark, odd_dir, str(tmp_path))

    return run


@pytest.mark.parametrize(
    "job",
    [
        amounts.stream_segments,
        amounts.stream_top_segments,
        amounts.stream_reordered_top_segments,
        amounts.stage_through,
        signals.stream_first_distinct_run,
        shells.stream_hierarchy_rollup,
        shells.stream_hierarchy_usage,
        shells.keyed_processor,
        record_streams.stream_distinct_messages,
        record_streams.stream_time_band_join,
        record_streams.stream_multiway_band_join,
        record_streams.stream_sliding_reduce,
        record_streams.stream_drop_late,
        record_streams.stream_running_min_filter,
    ],
    ids=lambda job: job.__name__,
)
def test_crashed_job_resumes_without_losing_or_duplicating_rows(
    after_a_crash, odd_dir, job
):
    assert_matches_sql(after_a_crash(job), odd_dir, EXPECTED[job])


def test_crashed_replay_applies_each_transfer_exactly_once(after_a_crash, odd_dir):
    expected = brute_force.yard_tops(brute_force.read_logs(odd_dir, "yard_lines"))
    assert_rows(after_a_crash(yards.stream_replay_transfers), expected)


@pytest.fixture
def in_random_parts(spark, odd_dir, tiny_blocks, tmp_path):
    """Stream a table to a job in three randomly ordered batches, restarting before each."""

    def run(table_name, start_queries):
        arrow_table = pq.read_table(table_path(odd_dir, table_name))
        indices = random.Random(3).sample(range(len(arrow_table)), len(arrow_table))
        (tmp_path / "in").mkdir()
        for part in range(3):
            pq.write_table(
                arrow_table.take(indices[part::3]), tmp_path / "in" / f"{part}.parquet"
            )
            stream_df = spark.readStream.schema(SCHEMAS[table_name]).parquet(
                str(tmp_path / "in")
            )
            with StreamJob(spark, str(tmp_path / "out"), state_partitions=2) as job:
                output_table = start_queries(job, stream_df)
                job.catch_up()
        return output_table

    return run


LARGEST_LISTS_SQL = f"""
SELECT rec_key, list(amount ORDER BY place)::VARCHAR AS amounts
FROM ({record_streams_sql.LARGEST_AMOUNTS_SQL}) GROUP BY rec_key
"""


@pytest.mark.parametrize(
    ("table", "start", "sql"),
    [
        ("pack_lines", tallies.keep_item_weights, packs_sql.SHARED_ITEM_WEIGHTS_SQL),
        ("range_lines", tallies.keep_pair_counts, ranges_sql.INTERVAL_PAIR_COUNTS_SQL),
        ("shell_lines", release_in_order, shells_sql.RELEASED_LINES_SQL),
        ("topic_records", records.read_amounts, record_streams_sql.DECODED_AMOUNTS_SQL),
        ("topic_records", records.keep_key_totals, records_sql.KEY_TOTALS_SQL),
        ("topic_records", records.keep_nested_keys, records_sql.CONTAINMENT_JOIN_SQL),
        (
            "topic_records",
            records.keep_latest_values,
            record_streams_sql.LATEST_RECORDS_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_are_independent_of_arrival_order_and_restarts(
    in_random_parts, odd_dir, table, start, sql
):
    assert_matches_sql(in_random_parts(table, start).read(), odd_dir, sql)


def test_rule_scores_count_each_line_once_across_restarts(
    spark, in_random_parts, odd_dir
):
    start_queries = partial(
        tallies.keep_rule_scores, rules=read_table(spark, odd_dir, "score_rules")
    )
    scores_df = in_random_parts("round_lines", start_queries).read()
    assert_matches_sql(scores_df, odd_dir, rounds_sql.RULE_SCORES_SQL)


def test_largest_amounts_are_updated_across_restarts(in_random_parts, odd_dir):
    largest_df = in_random_parts("topic_records", records.keep_largest_amounts).read()
    assert_matches_sql(
        largest_df.selectExpr("rec_key", "string(amounts)"), odd_dir, LARGEST_LISTS_SQL
    )


def test_small_total_is_updated_after_every_batch(in_random_parts, odd_dir):
    totals_table = in_random_parts("topic_records", records.keep_small_total)
    assert totals_table.read().count() == 3
    assert_matches_sql(totals_table.read_last(), odd_dir, records_sql.SMALL_TOTAL_SQL)


def test_delivery_preserves_headers_byte_for_byte(spark, in_random_parts, odd_dir):
    delivered_df = in_random_parts("topic_records", records.deliver_by_topic).read()
    source_df = read_table(spark, odd_dir, "topic_records")
    assert rows_of(delivered_df.orderBy("record_id")) == rows_of(
        source_df.orderBy("record_id")
    )


def test_redelivered_lines_are_deduplicated_and_only_changed_segments_are_written(
    spark, feed
):
    with StreamJob(spark) as job:
        segments = keep_segments(job, feed.stream())
        for first_seq, texts in [
            (0, ["1", "", "2"]),
            (1, ["", "2", "3"]),
            (0, ["1"]),
            (4, [""]),
        ]:
            append_lines(feed, first_seq, *texts)
            job.catch_up()

    expected_history = [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (2, 5, 2, False),
        (2, 5, 2, True),
    ]
    assert_rows(segments.history().drop("log_id", "version"), expected_history)


def test_staging_producer_and_consumer_run_and_resume_independently(
    spark, feed, tmp_path
):
    for first_seq, texts, expected in [
        (0, ["9"], (1, 9, 9)),
        (1, ["-5", "", "2"], (2, 6, 4)),
    ]:
        append_lines(feed, first_seq, *texts)
        with StreamJob(spark, str(tmp_path / "upstream")) as job:
            staging_table = stage_segments(job, feed.stream())
            job.catch_up()
        with StreamJob(spark, str(tmp_path / "downstream")) as job:
            summaries = summarize_stage(job, staging_table.stream())
            job.catch_up()
        assert_rows(summaries.read(), [("log", *expected)])


def test_state_survives_restart_with_cluster_state_store(
    spark, feed, tmp_path, monkeypatch
):
    monkeypatch.setattr("linewise.streaming.job.is_local", lambda _: False)
    for seq in range(2):
        append_lines(feed, seq, "4")
        with StreamJob(spark, str(tmp_path / "job")) as job:
            segments = keep_segments(job, feed.stream())
            job.catch_up()

    assert_rows(segments.read(), [("log", 1, 8, 2, False)])
    assert list(tmp_path.glob("job/checkpoints/segments/state/**/*.changelog"))


def test_reordered_lines_can_feed_order_dependent_job(spark, feed, tiny_blocks):
    with StreamJob(spark, state_partitions=2) as job:
        segments = keep_segments(job, release_in_order(job, feed.stream()).stream())
        for first_seq, texts in [
            (12, ["1"] * 9),
            (0, ["1"] * 3),
            (3, ["", *["1"] * 8]),
        ]:
            append_lines(feed, first_seq, *texts)
            job.catch_up()
    assert_rows(segments.read(), [("log", 1, 3, 3, True), ("log", 2, 17, 17, False)])


def test_snapshots_are_emitted_while_source_is_idle(spark, feed):
    append_lines(feed, 0, "[A]", "[B] [C]", "", "move 1 from 2 to 3")
    with StreamJob(spark) as job:
        snapshots = snapshot_heights(job, feed.stream(), timedelta(milliseconds=500))
        job.catch_up()
        min_versions = len(snapshots.versions()) + 3
        deadline = time.monotonic() + 60
        while len(snapshots.versions()) < min_versions and time.monotonic() < deadline:
            time.sleep(0.2)

    assert snapshots.read().select("taken_at").distinct().count() >= 3
    assert_rows(snapshots.read_last().drop("taken_at"), [("log", 1, 2), ("log", 3, 1)])


def test_keyed_processor_persists_state_and_emits_multiple_rows(spark, feed):
    def explode_letters(count, row):
        return count + len(row.line), list(enumerate(row.line, start=count))

    with StreamJob(spark) as job:
        letters_df = keyed_processor(
            feed.stream(),
            ["log_id"],
            "seq",
            lambda _: 10,
            explode_letters,
            "n int, letter string",
        )
        table = job.append("spelled", letters_df)
        for first_seq, texts in [(0, ["ab", "", "c"]), (3, ["d"])]:
            append_lines(feed, first_seq, *texts)
            job.catch_up()
    assert_rows(
        table.read(), [("log", n, letter) for n, letter in enumerate("abcd", start=10)]
    )


@pytest.mark.parametrize("ids", [["a_id", "b_id"], ["a_id", "b_id", "c_id"]])
def test_band_joins_match_equal_timestamps_and_evict_expired_state(
    spark, tmp_path, ids
):
    topics = AppendTable(spark, str(tmp_path / "topics"), SCHEMAS["topic_records"])
    batches = [
        [(0, "a")],
        [(0, "b"), (0, "c")],
        [(0, "b")],
        [(3600, letter) for letter in "abc"],
    ]
    with StreamJob(spark, state_partitions=1) as job:
        matches = records.append_matches(
            job, topics.stream(), ids, timedelta(seconds=1)
        )
        for batch_id, batch in enumerate(batches):
            rows = [
                (
                    batch_id,
                    f"items_{letter}",
                    "k",
                    "v",
                    BASE_TIME + timedelta(seconds=seconds),
                    None,
                )
                for seconds, letter in batch
            ]
            topics.append(spark.createDataFrame(rows, topics.schema))
            job.catch_up()
        (query,) = job.queries.values()
        state_row_counts = [
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        ]

    assert_rows(matches.read().select("a_id", "b_id"), [(0, 1), (0, 2), (3, 3)])
    # Only the last batch remains in each join's state: one left row and one right row in two buckets.
    assert state_row_counts == [3] * (len(ids) - 1)


def test_changelog_converges_to_batch_answers(spark, odd_dir):
    changelog = stream_result_changelog(spark, odd_dir).orderBy("version").collect()
    latest_by_key = {(row.log_id, row.label): row[:3] for row in changelog}
    assert sorted(latest_by_key.values()) == sorted(
        brute_force.compute_labelled_answers(odd_dir)
    )
    assert len(changelog) > len(latest_by_key)
