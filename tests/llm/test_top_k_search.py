"""Test norm-bucketed top-k search against brute-force inner products."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from linewise.llm import top_k_search
from linewise.llm.top_k_search import quantise, top_k_products
from tests.compare import assert_rows, rows_of
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        )


def uneven(random):
    return random.normal(size=(3000, 12)) * random.lognormal(2, 1.5, (3000, 1))


def equally_long(random):
    vectors = random.normal(size=(3000, 8))
    return 1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def full_of_ties(random):
    return random.integers(-1, 2, (3000, 3))


@pytest.mark.parametrize("make", [uneven, equally_long, full_of_ties])
def test_top_k_matches_brute_force(spark, make):
    rows = list(enumerate(make(np.random.default_rng(0)).astype(int).tolist()))
    queries = rows[::40]
    input_dfs = table(spark, queries), table(spark, rows)
    result_df = top_k_products(*input_dfs, 7, block_rows=30, shelf_rows=700)
    assert_rows(result_df, brute_force(queries, rows, 7))


@pytest.mark.parametrize("make", [uneven, equally_long])
def test_most_products_are_pruned(make, monkeypatch):
    vectors = np.vstack(
        [make(np.random.default_rng(seed)) for seed in range(4)]
    ).astype(int)
    norms = np.linalg.norm(vectors, axis=1)
    candidates = pa.table(
        {"id": range(len(vectors)), "vector": list(vectors), "length": norms}
    )
    query = candidates[:1].append_column("floor", [[-(2**63)]])
    original_products = top_k_search._TopKSearch._products
    product_counts = []

    def spy_products(*args):
        products = original_products(*args)
        product_counts.append(products.size)
        return products

    monkeypatch.setattr(top_k_search._TopKSearch, "_products", spy_products)
    top_k_search._search_partition(vectors.shape[1], 3, query, candidates)
    assert sum(product_counts) < len(vectors) / 5


def test_handles_nulls_duplicate_ids_and_ragged_vectors(spark):
    vectors = [[1, -2], [0, 0], [-3], [], [2**30 + 1, 0, 5], [2**30 + 3]]
    valid_rows = list(enumerate(vectors, start=1))
    vectors_df = table(
        spark,
        [*valid_rows, valid_rows[0], (3, [-4]), (None, [9]), (7, None), (8, [1, None])],
    )
    assert_rows(
        top_k_products(vectors_df, vectors_df, 20),
        brute_force(valid_rows, valid_rows, 20),
    )
    assert_rows(top_k_products(vectors_df, vectors_df.limit(0), 20), [])


def test_overflowing_scores_are_clamped_to_int64_range(spark):
    vectors_df = table(spark, [(1, [2**40]), (2, [2**40]), (3, [-(2**40)])])
    expected = [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))]
    assert_rows(
        top_k_products(vectors_df.filter("vec_id = 1"), vectors_df, 2), expected
    )


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = [0.5, -0.01, float("nan"), float("-inf"), None]
    vectors_df = spark.createDataFrame([(vector,)], "vector array<float>")
    assert rows_of(vectors_df.select(quantise(col("vector"), 64))) == [
        ([32, -1, None, None, None],)
    ]
