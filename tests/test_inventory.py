"""Compare transfer replay with a brute-force simulation, including logs split across tasks."""

import random

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from linewise.logs import yards
from linewise.logs.kind import LINE_ORDERING
from linewise.operators import inventory
from linewise.operators.blocks import BLOCK_SIZE_SETTING
from linewise.plans import yards as plans
from linewise.session import settings
from tests import brute_force
from tests.compare import assert_rows

EXPECTED = {
    plans.replay_transfers: brute_force.yard_tops,
    plans.final_inventory: brute_force.yard_inventory,
    plans.transfer_shortfalls: brute_force.yard_shortfalls,
    plans.stream_replay_transfers: brute_force.yard_tops,
    plans.stream_snapshots: brute_force.yard_heights,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_simulation(spark, data_dir, job):
    assert_rows(
        job(spark, data_dir),
        EXPECTED[job](brute_force.read_logs(data_dir, "yard_lines")),
    )


def generate_transfers(rng, initial_height, n_transfers, shortfall_rate):
    """Yield (quantity, source, target) over four stacks; ``shortfall_rate`` of them exceed stock."""
    heights = dict.fromkeys(range(1, 5), initial_height)
    for _ in range(n_transfers):
        source, target = rng.sample(sorted(heights), 2)
        quantity = min(rng.randint(1, 4), heights[source])
        if rng.random() < shortfall_rate:
            quantity = heights[source] + rng.randint(1, 9)
        moved = min(quantity, heights[source])
        heights[source] -= moved
        heights[target] += moved
        yield quantity, source, target


def test_long_logs_match_simulation_when_split_across_tasks(spark):
    rng = random.Random(5)
    logs = {}
    for log_id, height, n_transfers, shortfall_rate in [
        ("never_short", 6, 2000, 0),
        ("often_short", 6, 2000, 0.3),
        ("seldom_short", 150, 2000, 0.005),
        ("brief", 2, 20, 0.3),
    ]:
        stack_rows = [
            " ".join(f"[{c}]" for c in rng.sample("ABCDEFGH", 4)) for _ in range(height)
        ]
        moves = [
            f"move {qty} from {src} to {dst}"
            for qty, src, dst in generate_transfers(
                rng, height, n_transfers, shortfall_rate
            )
        ]
        logs[log_id] = list(enumerate([*moves[:150], *stack_rows, "", *moves]))
    logs["never_loaded"] = list(enumerate(["move 1 from 1 to 2"] * 500))
    lines_df = spark.createDataFrame(
        [(log_id, *line) for log_id, log in logs.items() for line in log],
        "log_id string, seq bigint, line string",
    )

    with settings(spark, {BLOCK_SIZE_SETTING: "100"}):
        inputs = (
            yards.load_stock(lines_df),
            yards.parse_transfers(lines_df),
            LINE_ORDERING,
        )
        stock_df = inventory.replay_transfers(*inputs)
        shortfalls_df = yards.shortfalls(lines_df)
        blocks_df = inventory.compute_rearrangements(*inputs).withColumn(
            "task", spark_partition_id()
        )
    expected_items = [
        (*row[:2], *row[5:], row[4]) for row in brute_force.yard_inventory(logs)
    ]
    assert_rows(inventory.explode_stock_items(stock_df, ["log_id"]), expected_items)
    assert_rows(shortfalls_df, brute_force.yard_shortfalls(logs))

    distribution_df = blocks_df.groupBy("log_id").agg(
        count("*"), count_distinct("task")
    )
    expected_distribution = [
        ("never_short", 22, 4),
        ("often_short", 22, 4),
        ("seldom_short", 23, 4),
    ]
    assert_rows(distribution_df.filter("log_id <> 'brief'"), expected_distribution)
