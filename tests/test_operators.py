"""Test the generic operators with inputs and parameters that the built-in jobs do not use."""

import random
from collections import Counter
from functools import reduce
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, least, lit, regexp_count

from linewise.functions.letters import LETTERS, letter_set, letter_set_weight
from linewise.logs.records import FLOORED_BALANCE
from linewise.operators.blocks import (
    BLOCK,
    PrefixAggregate,
    Ordering,
    ordered_collect,
    with_block,
    with_prefix_aggregates,
)
from linewise.operators.folds import Fold, ordered_fold
from linewise.operators.hierarchy import LEAF, POP, PUSH, resolve_paths, rollup_events
from linewise.operators.joins import broadcast_if_small, hash_salt, salted_join
from linewise.operators.segments import top_segments
from linewise.operators.subtrees import duplicate_subtrees
from linewise.operators.symbols import first_distinct_runs, longest_distinct_run
from tests.compare import assert_rows


@pytest.mark.parametrize("width", [1, 5, 10**6])
def test_prefix_aggregates_are_independent_of_block_width(spark, width):
    rng = random.Random(width)
    positions = [-(2**63), *sorted(rng.sample(range(-80, 80), 60)), 2**63 - 1]
    values = [rng.randint(-9, 9) for _ in positions]
    rows = [
        (key, pos, value)
        for key in "ab"
        for pos, value in zip(positions, values, strict=True)
    ]
    result_df = with_prefix_aggregates(
        spark.createDataFrame(
            [*rows, (None, 1, 1), ("a", None, 1)], "k string, at long, v int"
        ),
        Ordering(["k"], "at", width),
        total=PrefixAggregate.sum(col("v")),
        lowest=PrefixAggregate.min(col("v")),
    )
    sums = [0, *accumulate(values[:-1])]
    mins = [None, *accumulate(values[:-1], min)]
    expected = [
        (key, *row) for key in "ab" for row in zip(positions, sums, mins, strict=True)
    ]
    assert_rows(result_df.select("k", "at", "total", "lowest"), expected)


SPARSE_IDS = [n * 1_000_003 for n in range(700)]


@pytest.mark.parametrize(
    "ids",
    [[*SPARSE_IDS, 2**62, -(2**62)], [*range(350), *range(10**15, 10**15 + 350)]],
    ids=["outliers", "gap"],
)
def test_fitted_blocks_are_balanced_for_skewed_ids(spark, tiny_blocks, ids):
    df = spark.createDataFrame([(row_id,) for row_id in ids], "id long")
    block_sizes_df = (
        with_block(df, Ordering([], "id").fitted_to(df)).groupBy(BLOCK).count()
    )
    n_blocks, max_block_size = block_sizes_df.agg(count("*"), F.max("count")).first()
    assert n_blocks < 120 and max_block_size <= 9


@pytest.mark.parametrize("k", [1, 5])
def test_top_segments_for_any_k(spark, k):
    rng = random.Random(k)
    amounts = [
        rng.choice([None, rng.randint(-20, 20), rng.randint(0, 3)]) for _ in range(400)
    ]
    entries_df = spark.createDataFrame(
        [("a", pos, amount is None, amount) for pos, amount in enumerate(amounts)],
        "key string, at long, opens boolean, amount int",
    )
    runs = groupby(amounts, lambda amount: amount is not None)
    totals = sorted((sum(run) for is_segment, run in runs if is_segment), reverse=True)
    expected = [("a", len(totals), totals[0], sum(totals[:k]))]
    assert_rows(
        top_segments(entries_df, Ordering(["key"], "at", 60), best=1, top=k), expected
    )


@pytest.mark.parametrize("merge", [None, str.__add__])
def test_ordered_fold_preserves_order_with_or_without_merge(spark, tiny_blocks, merge):
    rows = [
        (key, pos, letter)
        for key in (1, 2)
        for pos, letter in enumerate(LETTERS[::key])
    ]
    concat_fold = Fold(
        str, lambda acc, letter: acc + letter, lambda acc: (acc,), "w string", merge
    )
    reversed_df = spark.createDataFrame(rows[::-1], "key int, at long, letter string")
    folded_df = ordered_fold(
        reversed_df, Ordering(["key"], "at"), "letter", concat_fold
    )
    assert_rows(folded_df, [(1, LETTERS), (2, LETTERS[::2])])


def test_ordered_collect_preserves_order_across_blocks(spark, tiny_blocks):
    df = spark.range(40).repartition(3).withColumn("key", col("id") % 2)
    collected_df = ordered_collect(df, Ordering(["key"], "id"), col("id"), "ids")
    assert dict(collected_df.collect()) == {
        key: list(range(key, 40, 2)) for key in (0, 1)
    }


def test_floored_balance_state_has_constant_size(spark, tiny_blocks):
    amounts = [5, -9, 4, 30, *[-1] * 40, 2]
    assert reduce(FLOORED_BALANCE.step, amounts, FLOORED_BALANCE.start()) == (2, 45, 7)
    transactions = [("k", *transaction) for transaction in enumerate(amounts)]
    df = spark.createDataFrame(transactions, ["key", "at", "amount"])
    folded_df = ordered_fold(df, Ordering(["key"], "at"), "amount", FLOORED_BALANCE)
    assert_rows(folded_df, [("k", 2, 45, 7)])


def test_longest_distinct_run_spans_many_tiles_with_large_alphabet(spark):
    run = "".join(map(chr, range(0x10000, 0x10000 + 200_000)))
    rows = [("wide", 0, f"ab{run[5]}{run}{run[9]}"), ("narrow", 0, "abab")]
    lines_df = spark.createDataFrame(rows, "key string, at long, body string")
    longest_df = longest_distinct_run(lines_df, Ordering(["key"], "at"), "body")
    assert_rows(longest_df, [("wide", 200_000, 200_003, run), ("narrow", 2, 2, "ab")])


def test_first_distinct_runs_finds_run_at_end_of_long_line(spark):
    line = "a😀" * 100_000 + "bc"
    lines_df = spark.createDataFrame(
        [("k", 0, line)], "key string, at long, body string"
    )
    runs_df = first_distinct_runs(
        lines_df, Ordering(["key"], "at"), "body", [1, 3, 4, 5]
    )
    assert_rows(runs_df, [("k", 1, 1), ("k", 3, 200_001), ("k", 4, 200_002)])


def test_paths_and_rollups_are_correct_across_blocks_in_deep_hierarchy(spark):
    rng = random.Random(2)
    events = []
    stack = []
    leaves = []
    totals = Counter()
    for pos in range(3000):
        step = rng.choice(
            [PUSH, PUSH, POP, LEAF] if pos < 1600 else [PUSH, POP, POP, POP, LEAF]
        )
        events.append(("k", pos, step, f"n{pos}", pos if step == LEAF else None))
        stack = {PUSH: [*stack, f"n{pos}"], POP: stack[:-1], LEAF: stack}[step]
        if step == LEAF and stack:
            leaves.append((pos, "/".join(stack)))
            totals.update(dict.fromkeys(accumulate(stack, "{}/{}".format), pos))
    df = spark.createDataFrame(
        events, "key string, at long, step int, name string, size long"
    )
    ordering = Ordering(["key"], "at", 500)

    assert_rows(
        resolve_paths(df, ordering).select("at", array_join("path", "/")), leaves
    )
    assert_rows(
        rollup_events(df, ordering, "size").select("node", "total"), totals.items()
    )


def test_duplicate_subtrees_counts_file_with_equivalent_paths_once(spark):
    leaves = [
        ("x", ["/", "a/b"]),
        ("x", ["/", "a", "b"]),
        ("y", ["c"]),
        ("z", ["d", "b"]),
    ]
    df = spark.createDataFrame(
        [(*leaf, "f") for leaf in leaves], ["key", "path", "label"]
    )
    duplicates_df = duplicate_subtrees(df, ["key"], "label").select(
        "key", "node", "n_copies"
    )
    parent_dirs = [("x", "/a/b", 3), ("y", "c", 3), ("z", "d/b", 3)]
    assert_rows(duplicates_df, [*parent_dirs, ("x", "/a", 2), ("z", "d", 2)])


def test_duplicate_subtrees_compares_deep_chains_level_by_level(spark):
    chains = {"x": range(1, 600), "y": range(1, 598)}
    leaves = [(key, ["d"] * depth, "f") for key in chains for depth in chains[key]]
    df = spark.createDataFrame(leaves, ["key", "path", "label"])
    duplicates_df = duplicate_subtrees(df, ["key"], "label")
    depths = [
        regexp_count(col_name, lit("d")) for col_name in ("node", "original.node")
    ]
    assert_rows(
        duplicates_df.filter("key = 'y'").select(*depths),
        [(n, n + 2) for n in range(1, 598)],
    )


def test_letter_set_weight_counts_each_distinct_letter_once(spark):
    df = spark.createDataFrame([(LETTERS * 2,), ("aZZé1",), ("",)], "text string")
    assert_rows(
        df.select(letter_set_weight(letter_set("text"))), [(1378,), (53,), (0,)]
    )


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(300).select("id", least(col("id") % 10, lit(3)).alias("k"))
    lookup_df = spark.range(1, 6).select(
        col("id").alias("k"), (col("id") * 2).alias("v")
    )
    joined_df = salted_join(
        skewed_df, lookup_df, ["k"], hash_salt("id", buckets=8), "left"
    )
    assert_rows(joined_df, map(tuple, skewed_df.join(lookup_df, "k", "left").collect()))


def test_broadcast_hint_is_added_only_within_row_limit(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, limit=9) is df
    assert broadcast_if_small(df, limit=10) is not df
