"""Test blocking, tiling and connected components with size limits that force many batches."""

import random
from collections import defaultdict
from itertools import combinations, pairwise
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql.functions import lit

from linewise.llm.buckets import BlockingScheme, build_candidate_groups
from linewise.llm.components import EDGES_SCHEMA, connected_components
from linewise.llm.linking import TileSize, find_linked_components
from linewise.llm.scratch import ScratchDir
from tests.compare import assert_rows, rows_of
from tests.llm.corpus import label_connected_components


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark, "test") as scratch_dir:
        yield scratch_dir


def test_scratch_cleanup_deletes_files_and_preserves_kept_rows(spark):
    with ScratchDir(spark, "test") as scratch:
        stored_df = scratch.store(spark.range(3))
        file_path = Path(urlsplit(stored_df.inputFiles()[0]).path)
        kept_df = scratch.keep(stored_df)
    assert not file_path.exists() and kept_df.count() == 3


def test_graph_larger_than_one_batch_is_contracted_iteratively(spark, scratch):
    chain = list(pairwise(range(150)))
    star = [(2000, leaf) for leaf in range(1000, 1100)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star[:9], (-5, -4), (777, 777)], EDGES_SCHEMA
    )
    expected = [(node, 0) for node in range(150)] + [(-5, -5), (-4, -5), (777, 777)]
    expected += [(node, 1000) for node in (*range(1000, 1100), 2000)]
    assert_rows(
        connected_components(scratch.store(edges_df.repartition(4)), scratch, 60),
        expected,
    )


@pytest.mark.parametrize("agree", [1, 3])
def test_items_with_enough_matching_blocks_share_a_candidate_group(
    spark, scratch, agree
):
    rng = np.random.default_rng(agree)
    signatures = rng.integers(0, 12, (90, 6), dtype=np.uint32)
    signatures[:, 0] = 7
    rows = [(node, signature.tobytes()) for node, signature in enumerate(signatures)]
    items_df = scratch.store(
        spark.createDataFrame(rows, "node bigint, signature binary")
    )
    groups_by_node = defaultdict(set)
    for row in build_candidate_groups(
        items_df, BlockingScheme(6, 4, agree), scratch
    ).collect():
        groups_by_node[row.node].add(row.group)

    pairs = list(combinations(range(len(rows)), 2))
    candidate_pairs = {
        (a, b) for a, b in pairs if groups_by_node[a] & groups_by_node[b]
    }
    assert candidate_pairs >= {
        (a, b) for a, b in pairs if (signatures[a] == signatures[b]).sum() >= agree
    }
    assert (len(candidate_pairs) < len(pairs) / 2) == (agree > 1)


def test_skewed_group_yields_exact_components_without_all_pairs_comparison(
    spark, scratch
):
    rng = random.Random(1)
    positions = [0] * 1500 + [1, 2, 3] + rng.sample(range(5, 60), 25)
    rng.shuffle(positions)
    n_comparisons = spark.sparkContext.accumulator(0)

    def make_adjacency_predicate(members, _):
        values = np.asarray(members["place"])

        def is_adjacent(left, right):
            n_comparisons.add(len(left))
            return np.abs(values[left] - values[right]) <= 1

        return is_adjacent

    rows = [(9, node, position) for node, position in enumerate(positions)]
    members_df = spark.createDataFrame(rows, "group bigint, node bigint, place bigint")
    roots = dict(
        rows_of(
            find_linked_components(
                members_df, make_adjacency_predicate, lit(8), scratch, TileSize(128)
            )
        )
    )

    expected = label_connected_components(
        len(positions), lambda a, b: abs(positions[a] - positions[b]) <= 1
    )
    assert [roots.get(node, node) for node in range(len(positions))] == expected
    assert n_comparisons.value < 40 * len(positions)
