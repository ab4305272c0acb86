"""Tests for file sizes near the BIGINT limit, with hand-computed expected results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linewise.plans import shells
from linewise.session import settings
from linewise.streaming.backfill import MIN_SLICES_SETTING
from tests.compare import assert_rows

HUGE_SIZE = 5 * 10**18
LOGS = {
    "stray": [f"{2**63 - 1} x", "$ cd /", "5 y"],
    "apart": ["$ cd a", f"{HUGE_SIZE} x", "$ cd ..", "$ cd b", f"{HUGE_SIZE} y"],
    "beyond": ["$ cd /", f"{HUGE_SIZE} x", "$ cd c", f"{HUGE_SIZE} y"],
}
EXPECTED_TOTALS = [
    *[("stray", "/", 5, 1), ("apart", "a", HUGE_SIZE, 1), ("apart", "b", HUGE_SIZE, 1)],
    *[("beyond", "/", None, 2), ("beyond", "/c", HUGE_SIZE, 1)],
]
EXPECTED_USAGE = [("stray", 5, 5), ("apart", 0, None), ("beyond", 0, None)]
EXPECTED_RANKING = [
    (1, "/", None, 2),
    (2, "/c", HUGE_SIZE, 1),
    (3, "a", HUGE_SIZE, 1),
    (4, "b", HUGE_SIZE, 1),
]


@pytest.fixture
def huge_dir(tmp_path):
    rows = [
        (log_id, *line) for log_id, lines in LOGS.items() for line in enumerate(lines)
    ]
    table = pa.table(list(zip(*rows, strict=True)), names=["log_id", "seq", "line"])
    pq.write_table(table, tmp_path / "shell_lines.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (shells.hierarchy_rollup, EXPECTED_TOTALS),
        (shells.hierarchy_usage, EXPECTED_USAGE),
        (
            shells.smallest_above,
            [("stray", -39_999_995, "/", 5), ("beyond", None, "/", None)],
        ),
        (shells.largest_paths_overall, EXPECTED_RANKING),
        (shells.cleanup_plan, [("beyond", 1, "/c", HUGE_SIZE)]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_only_overflowing_totals_are_null(spark, huge_dir, job, expected):
    assert_rows(job(spark, huge_dir), expected)


@pytest.mark.parametrize("n_slices", [1, 4])
def test_streaming_results_are_independent_of_batch_boundaries(
    spark, huge_dir, n_slices
):
    with settings(spark, {MIN_SLICES_SETTING: str(n_slices)}):
        assert_rows(shells.stream_hierarchy_rollup(spark, huge_dir), EXPECTED_TOTALS)
        assert_rows(shells.stream_hierarchy_usage(spark, huge_dir), EXPECTED_USAGE)
