"""Test SetSketch registers and near-duplicate components against exact Jaccard similarity."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from linewise.llm.arrays import mix64
from linewise.llm.linking import TileSize
from linewise.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from linewise.llm.set_sketch import estimate_similarity, merge_sketches, sketch_sets
from tests.compare import assert_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
    label_connected_components,
    with_conflicting_columns,
)


def compute_sketches(*sets: range) -> np.ndarray:
    return sketch_sets(
        mix64(np.concatenate(sets).astype(int)), np.array([*map(len, sets)]), 1024
    )


def test_merged_sketches_equal_sketch_of_union():
    sketches = compute_sketches(range(3), range(2, 5000), range(5000), range(0))
    assert np.array_equal(merge_sketches(sketches[0], sketches[1]), sketches[2])
    assert np.array_equal(merge_sketches(sketches[0], sketches[3]), sketches[0])


@pytest.mark.parametrize(
    "other", [range(400), range(300), range(100, 500), range(400, 403)]
)
def test_similarity_estimate_approximates_exact_jaccard(other):
    first, second = compute_sketches(range(400), other)[:, None]
    jaccard = len({*range(400)} & {*other}) / len({*range(400), *other})
    estimate = estimate_similarity(
        first, second, np.array([400]), np.array([len(other)])
    )
    assert estimate[0] == pytest.approx(jaccard, abs=0.05)


def brute_force(texts, shingle_words=5, threshold=Fraction(3, 4)):
    def get_shingles(text):
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        return {tuple(words[start : start + shingle_words]) for start in starts}

    def is_near_duplicate(a, b):
        return shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        )

    shingles = [get_shingles(text) for text in texts]
    labels = label_connected_components(len(texts), is_near_duplicate)
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    template, passage, long_doc, boundary_doc = (
        generate_words(rng, n) for n in (120, 60, 30_000, 16)
    )
    word_lists = [
        replace_random_words(rng, template, rng.randint(0, 6)) for _ in range(150)
    ]
    word_lists += [passage + generate_words(rng, rng.randint(5, 60)) for _ in range(60)]
    # Sharing 9 of 12 shingles is exactly at the Jaccard threshold; 8 of 12 is below it.
    word_lists += [
        boundary_doc,
        boundary_doc[:13],
        boundary_doc[4:],
        long_doc,
        replace_random_words(rng, long_doc, 500),
        long_doc[:9000],
        ["one"] * 9,
    ]
    for _ in range(12):
        word_lists.append(template := replace_random_words(rng, template, 3))
    short_texts = [
        "Two  words",
        "two\x0bWORDS\n",
        "two words more",
        "É b",
        "é b",
        "one one one one one",
    ]
    texts = (
        [" ".join(words) for words in word_lists] + short_texts + EDGE_CASE_TEXTS * 2
    )
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "tile", [TileSize(), TileSize(members=20)], ids=["whole", "tiled"]
)
def test_components_match_brute_force(spark, texts, tile):
    docs_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    assert_rows(near_duplicate_components(docs_df, tile=tile), brute_force(texts))


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    n_comparisons = spark.sparkContext.accumulator(0)
    passage = generate_words(rng, 104)
    texts = [
        " ".join(passage + generate_words(rng, n_extra))
        for n_extra in [0] + [20, 40] * 1000
    ]

    def spy_estimate_similarity(first, *args):
        n_comparisons.add(len(first))
        return estimate_similarity(first, *args)

    monkeypatch.setattr(
        "linewise.llm.near_dedup.estimate_similarity", spy_estimate_similarity
    )
    components_df = near_duplicate_components(
        make_documents_df(spark, enumerate(texts)), tile=TileSize(100)
    )
    expected = [(n, 0 if n % 2 else n) for n in range(len(texts))]
    assert_rows(components_df.select("doc_id", "component_id"), expected)
    assert n_comparisons.value < 64 * len(texts)


def test_shingle_size_and_threshold_are_configurable(spark, texts):
    config = NearDuplicateConfig(shingle_words=2, threshold=Fraction(9, 10))
    docs_df = make_documents_df(spark, enumerate(texts)).toDF("number", "body")
    components_df = near_duplicate_components(
        docs_df, config, id_column="number", text_column="body"
    )
    assert_rows(components_df, brute_force(texts, 2, config.threshold))


ROWS = [(4, "a b"), (4, "a b"), (9, "A b"), (None, "a b"), (5, None), (6, None)]


def test_handles_duplicate_rows_and_null_ids(spark):
    expected = [(4, 1, 4, True)] * 2 + [(9, 1, 4, False), (None, 1, None, True)]
    components_df = near_duplicate_components(make_documents_df(spark, ROWS))
    assert_rows(components_df, [*expected, (5, 0, 5, True), (6, 0, 6, True)])


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, ROWS))
    )
    assert_rows(
        deduplicated_df,
        rows_of(
            with_conflicting_columns(make_documents_df(spark, [ROWS[0], *ROWS[3:]]))
        ),
    )
