"""Test that a weekly load scans its input lines and the stored block index only once."""

from datetime import date, datetime

from linewise.logs.refresh import SegmentStore
from linewise.sinks.outputs import Outputs
from linewise.sources.tables import LINE_SCHEMA
from tests.compare import assert_rows

WEEKS = [date(2024, 2, 5), date(2024, 2, 12)]
EARLY = datetime(2024, 2, 6)
LATE = datetime(2024, 2, 13)


def test_load_reads_each_line_once_and_leaves_nothing_cached(spark):
    sc = spark.sparkContext
    store = SegmentStore(Outputs(spark))
    n_read = sc.accumulator(0)
    cached_before = set(sc._jsc.getPersistentRDDs())

    def read_line(seq):
        n_read.add(1)
        return "log", seq, "2", EARLY

    for week, seqs in zip(WEEKS, [range(5), range(5, 10)], strict=True):
        lines_rdd = sc.parallelize(seqs, 1).map(read_line)
        store.load(spark.createDataFrame(lines_rdd, LINE_SCHEMA), week)

    assert_rows(
        store.revisions.read(), [("log", WEEKS[0], 10, 10), ("log", WEEKS[1], 20, 20)]
    )
    assert n_read.value == 10
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before


def test_full_key_lookup_uses_one_scan_and_no_broadcast(spark):
    table = Outputs(spark).keyed_table("cells", "a string, b int, v int", ["a", "b"])
    table.upsert(
        spark.createDataFrame([("x", 1, 1), ("x", 2, 2), (None, 1, 3)], table.schema)
    )
    table.upsert(spark.createDataFrame([("x", 1, None)], table.schema))

    matched_df = table.read(
        spark.createDataFrame([(1, "x"), (1, "x"), (1, None)], "b int, a string")
    )

    plan = matched_df._jdf.queryExecution().simpleString()
    assert_rows(matched_df, [("x", 1, None)])
    assert plan.count("FileScan") == 1 and "Broadcast" not in plan


def test_load_with_only_duplicate_or_malformed_lines_still_reports_their_logs(spark):
    # The malformed lines are synthetic test data.
    rows = [
        *[
            (log_id, 0, "4", EARLY)
            for log_id in ("copied", "copied", "null", "unnumbered", None)
        ],
        ("copied", 0, "4", LATE),
        ("null", 1, None, LATE),
        ("unnumbered", None, "1", LATE),
        ("rejected", 0, "x", LATE),
        ("empty", 0, "", LATE),
    ]
    store = SegmentStore(Outputs(spark))
    store.load_weekly(spark.createDataFrame(rows, LINE_SCHEMA))

    log_ids = ("copied", "null", "unnumbered")
    assert_rows(
        store.revisions.read(),
        [(log_id, week, 4, 4) for log_id in log_ids for week in WEEKS],
    )
