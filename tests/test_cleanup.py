"""Compare the cleanup plan with a brute-force simulation."""

import random

import pytest

from linewise.logs import shells
from linewise.operators.cleanup import cleanup_plan
from linewise.plans import shells as plans
from tests.brute_force import compute_cleanup_steps, read_logs
from tests.compare import assert_rows
from tests.odd_tables import LINE_GENERATORS


def test_plan_matches_simulation(spark, data_dir):
    expected = list(compute_cleanup_steps(read_logs(data_dir, "shell_lines")))
    assert max(step_no for _, step_no, *_ in expected) > 2
    assert_rows(plans.cleanup_plan(spark, data_dir), expected)


@pytest.mark.parametrize("n_nodes", [1, 3, 8])
def test_plan_is_independent_of_node_limit_per_task(spark, n_nodes):
    rng = random.Random(n_nodes)
    logs = {
        f"log_{n}": list(enumerate(LINE_GENERATORS["shell"](rng, 90)))
        for n in range(150)
    }
    lines_df = spark.createDataFrame(
        [(log_id, *line) for log_id, log in logs.items() for line in log],
        "log_id string, seq bigint, line string",
    )
    plan_df = cleanup_plan(
        shells.resolve_files(lines_df), ["log_id"], "file_size", 10_000_000, n_nodes
    )
    assert_rows(plan_df, compute_cleanup_steps(logs, 10_000_000))


def test_plan_breaks_size_ties_by_path_and_excludes_root(spark):
    leaves = [("disk", ["/", f"d{n:02}"], 10) for n in range(30)] + [
        ("disk", ["/"], 500)
    ]
    leaves_df = spark.createDataFrame(
        leaves, "host string, path array<string>, size bigint"
    )
    plan_df = cleanup_plan(leaves_df, ["host"], "size", limit=100, n_nodes=12)
    assert_rows(plan_df, [("disk", n + 1, f"/d{n:02}", 10) for n in range(30)])
