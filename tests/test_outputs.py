"""Test output tables: write retries, upserts, quarantine, strict mode and idempotent loads."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from linewise.logs import amounts, signals
from linewise.logs.analysis import RejectedLineError, analyse
from linewise.logs.refresh import SegmentStore
from linewise.plans.amounts import top_segments
from linewise.plans.quality import observe_rows, skip_malformed
from linewise.plans.quality_sql import QUARANTINE_SQL
from linewise.plans.ranges import interval_pair_counts, write_json_records
from linewise.plans.ranges_sql import RANGE_PAIRS_SQL
from linewise.plans.records import route
from linewise.plans.rounds import inverse_rule_lookup, rule_scores
from linewise.sinks.outputs import Outputs
from linewise.sources.tables import LINE_SCHEMA
from tests.compare import assert_matches_sql, assert_rows, fetch, rows_of


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))


def test_append_batch_is_idempotent(spark, outputs):
    table = outputs.table("numbers", "id bigint")
    assert_rows(table.read(), [])
    for batch_id, n_rows in [(0, 2), (0, 9), (4, 1)]:
        table.append_batch(spark.range(n_rows), batch_id)

    assert table.versions() == [0, 4]
    assert_rows(table.read(), [(0,), (1,), (0,)])
    assert_rows(table.read_last(), [(0,)])


def test_failed_write_leaves_no_visible_rows(spark, outputs):
    table = outputs.table("numbers", "id bigint")
    failing_col = when(col("id") == 7, raise_error("lost")).otherwise(col("id"))
    with pytest.raises(PySparkException):
        table.append_batch(spark.range(8).select(failing_col.alias("id")), 0)
    assert_rows(table.read(), [])

    table.append_batch(spark.range(1), 0)
    assert_rows(table.read(), [(0,)])


def test_upserts_replace_by_key_before_and_after_compaction(spark, outputs):
    table = outputs.keyed_table("pairs", "k string, v int", ["k"])
    table.upsert(spark.createDataFrame([("a", 1), ("b", 2)], table.schema))
    table.upsert(spark.createDataFrame([("b", None), ("c", 3)], table.schema))
    assert_rows(table.read(), [("a", 1), ("b", None), ("c", 3)])

    table.compact()
    table.upsert(spark.createDataFrame([("a", 4)], table.schema))
    assert_rows(table.read(), [("a", 4), ("b", None), ("c", 3)])
    assert_rows(
        table.read(only=spark.createDataFrame([("a",)], "k string")), [("a", 4)]
    )
    assert table.history().count() == 5


def test_repeated_upserts_trigger_auto_compaction(spark, outputs, monkeypatch):
    monkeypatch.setattr("linewise.sinks.tables.COMMITS_PER_COMPACTION", 3)
    table = outputs.keyed_table("pairs", "k int, v int", ["k"], needs="v")
    for row in [(1, 1), (2, 2), (1, None), (3, 3), (2, 4), (3, None), (4, 5), (3, 6)]:
        table.upsert(spark.createDataFrame([row], table.schema).coalesce(1))
        assert len(table.read().inputFiles()) <= 3
    assert_rows(table.read(), [(2, 4), (3, 6), (4, 5)])


def test_stale_answer_is_retracted(spark, outputs):
    base_rows = [("a", 0, "ab"), ("a", 2, "cd")]
    for rows, log_ids in [
        ([*base_rows, ("b", 0, "wxyz")], "ab"),
        ([*base_rows, ("a", 1, "bbcc")], "b"),
    ]:
        lines_df = spark.createDataFrame(rows, ["log_id", "seq", "line"])
        analyse(signals.SIGNAL, signals.summarize, lines_df, outputs)
        assert_rows(
            outputs.answers.read(), [(log_id, "day6part1", "4") for log_id in log_ids]
        )


@pytest.mark.parametrize(
    ("kind", "number", "job"),
    [
        ("amount", 1, top_segments),
        ("round", 2, rule_scores),
        ("range", 4, interval_pair_counts),
    ],
)
def test_rejected_lines_raise_in_strict_mode_and_are_otherwise_quarantined(
    spark, odd_dir, outputs, kind, number, job
):
    with pytest.raises(RejectedLineError, match=f"of log {kind}_"):
        job(spark, odd_dir, outputs.folder, strict=True)
    assert outputs.answers.versions() == []

    summary = rows_of(job(spark, odd_dir, outputs.folder))
    rejected_sql = f"SELECT * FROM ({QUARANTINE_SQL}) WHERE kind = '{kind}'"
    assert_matches_sql(outputs.quarantine.read(), odd_dir, rejected_sql)
    expected = [
        (row[0], f"day{number}part{part}", str(row[part + 1]))
        for row in summary
        for part in (1, 2)
    ]
    assert_rows(outputs.answers.read(), expected)


def test_strict_mode_accepts_valid_lines(spark, outputs):
    lines_df = spark.createDataFrame(
        [("a", 0, "4"), ("a", 1, "")], ["log_id", "seq", "line"]
    )
    summary_df = analyse(
        amounts.AMOUNT, amounts.summarize, lines_df, outputs, strict=True
    )
    assert_rows(summary_df, [("a", 1, 4, 4)])


def test_every_line_is_either_parsed_or_quarantined(spark, odd_dir, outputs):
    quarantine_df = skip_malformed(spark, odd_dir, outputs.folder)
    for kind in ("amount", "round", "range"):
        valid_df = outputs.table(
            f"typed_{kind}_lines", "log_id string, seq bigint"
        ).read()
        invalid_df = quarantine_df.filter(col("kind") == kind).select("log_id", "seq")
        assert_rows(
            valid_df.union(invalid_df),
            fetch(odd_dir, f"SELECT DISTINCT #1, #2 FROM {kind}_lines"),
        )


def test_observed_rows_are_copied_unchanged(spark, odd_dir, outputs):
    observe_rows(spark, odd_dir, outputs.folder)
    copied_df = outputs.table("copied_yard_lines", LINE_SCHEMA).read()
    assert_matches_sql(copied_df, odd_dir, "SELECT * FROM yard_lines")


def test_route_partitions_output_by_branch(spark, odd_dir, tmp_path):
    route(spark, odd_dir, str(tmp_path))
    partition_dirs = sorted(path.name for path in tmp_path.glob("branches/*/branch=*"))
    assert partition_dirs == ["branch=keyless", "branch=lowercase", "branch=uppercase"]


def test_ambiguous_rules_are_reported(spark, odd_dir, outputs):
    inverse_rule_lookup(spark, odd_dir, outputs.folder)
    report = outputs.table(
        "ambiguous_rules", "context string, outcome string, n_rules bigint"
    )
    assert_rows(report.read(), [("A", "win", 2), ("C", "lose", 2)])


def test_json_records_round_trip_with_stable_unique_ids(spark, data_dir, tmp_path):
    records_df = write_json_records(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        records_df.drop("message_id", "payload"), data_dir, RANGE_PAIRS_SQL
    )

    rows = records_df.collect()
    assert len({row.message_id for row in rows} - {None}) == len(rows)
    bound_cols = ("a_lo", "a_hi", "b_lo", "b_hi")
    assert all(
        json.loads(row.payload) == {name: row[name] for name in bound_cols}
        for row in rows
    )
    for output_dir in (str(tmp_path), None):
        assert_rows(write_json_records(spark, data_dir, output_dir), map(tuple, rows))


def test_weekly_loads_are_resumable_and_idempotent(spark, outputs, tiny_blocks):
    weeks = [date(2024, 2, 5), date(2024, 2, 12)]
    early = datetime(2024, 2, 11, 23, 59)
    late = datetime(2024, 2, 12)
    rows = [
        ("a", 0, "5", early),
        ("a", 20, "7", early),
        ("b", 0, "1", early),
        ("a", 9, "", late),
    ]
    lines_df = spark.createDataFrame(rows, LINE_SCHEMA)

    SegmentStore(outputs).load(lines_df.filter("line <> ''"), weeks[0])
    store = SegmentStore(outputs)
    store.load_weekly(lines_df)
    assert len(outputs.answers.versions()) == 2
    store.load(lines_df.filter("line <> ''"), weeks[0])

    expected_revisions = [
        ("a", weeks[0], 12, 12),
        ("b", weeks[0], 1, 1),
        ("a", weeks[1], 7, 12),
    ]
    assert_rows(store.revisions.read(), expected_revisions)
    current_df = outputs.answers.read().filter("log_id = 'a'")
    assert_rows(current_df, [("a", "day1part1", "7"), ("a", "day1part2", "12")])
