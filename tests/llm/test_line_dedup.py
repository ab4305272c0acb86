"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linewise.llm.line_dedup import LineSimilarityConfig, dedup_lines
from linewise.llm.linking import TileSize
from linewise.llm.simhash import (
    QUORUM,
    bigram_counts,
    edit_distance,
    is_within_edit_distance,
    edit_distance_lower_bound,
    compute_simhashes,
)
from linewise.llm.words import ALPHANUMERIC_TABLE, Words
from tests.compare import assert_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
    label_connected_components,
    with_conflicting_columns,
)


@settings(database=None, deadline=None)
@given(st.text("abé ", max_size=14), st.text("abé ", max_size=14))
def test_edit_distance_matches_dynamic_programming_reference(first, second):
    row = list(range(len(second) + 1))
    for first_char in first:
        prev_row, row = row, [row[0] + 1]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert edit_distance(first, second) == row[-1]


@pytest.mark.parametrize("n_edits", [0, 1, 5, 40])
def test_is_within_edit_distance_is_exact_at_threshold(n_edits):
    rng = random.Random(n_edits)
    words = generate_words(rng, 20) * 3
    first = " ".join(words)
    second = " ".join(replace_random_words(rng, words, n_edits))
    distance = edit_distance(first, second)
    assert is_within_edit_distance(
        first, second, distance
    ) and not is_within_edit_distance(first, second, distance - 1)


@settings(database=None, deadline=None)
@given(st.text("abé ", max_size=40), st.text("abé ", max_size=40), st.integers(0, 20))
def test_lower_bounds_are_consistent_with_exact_edit_distance(first, second, max_edits):
    distance = edit_distance(first, second)
    assert edit_distance_lower_bound(*bigram_counts([first, second])) <= distance
    assert is_within_edit_distance(first, second, max_edits) == (distance <= max_edits)


def compute_fingerprints(lines, quorum=QUORUM):
    return compute_simhashes(
        Words(pa.array(lines), ALPHANUMERIC_TABLE), 512, quorum
    ).view(np.uint32)


def test_hamming_distance_grows_with_edit_count():
    rng = random.Random(0)
    words = generate_words(rng, 400)
    fingerprints = compute_fingerprints(
        [
            " ".join(replace_random_words(rng, words, n_edits))
            for n_edits in (0, 0, 4, 80, 400)
        ]
    )
    same, near, far, unrelated = np.bitwise_count(
        fingerprints[1:] ^ fingerprints[0]
    ).sum(axis=1)
    assert 0 == same < near < 40 < far < 160 < unrelated


@pytest.mark.parametrize("n_words", [40, 300])
def test_lines_differing_by_three_words_share_a_fingerprint_block(n_words):
    rng = random.Random(n_words)
    lines = [[word[:8] for word in generate_words(rng, n_words)] for _ in range(500)]
    first = compute_fingerprints([" ".join(words[:-2]) for words in lines])
    second = compute_fingerprints([" ".join(words[1:]) for words in lines])
    assert (first == second).any(axis=1).all()


def max_bucket_size(phrase, quorum=QUORUM):
    rng = random.Random(5)
    fingerprints = compute_fingerprints(
        [" ".join([phrase, *generate_words(rng, 4)]) for _ in range(2000)], quorum
    )
    return max(
        np.unique(block, return_counts=True)[1].max() for block in fingerprints.T
    )


def test_common_words_do_not_cause_bucket_skew():
    assert max_bucket_size("the of and") <= 3


def test_higher_quorum_reduces_bucket_skew_for_templated_lines():
    phrase = "this entry was posted under general news by"
    assert 5 * max_bucket_size(phrase, quorum=20) < max_bucket_size(phrase)


def test_fingerprints_are_independent_of_batching():
    rng = random.Random(7)
    lines = [" ".join(generate_words(rng, size)) for size in (0, 1, 84, 5, 85, 3000, 9)]
    assert np.array_equal(
        compute_fingerprints(lines),
        np.vstack([compute_fingerprints([line]) for line in lines]),
    )


def brute_force(texts):
    def normalise(line):
        return " ".join(re.findall(r"[0-9a-z\x80-\U0010ffff]+", line.lower()))

    def is_near_duplicate(a, b):
        block_distances = np.bitwise_count(fingerprints[a] ^ fingerprints[b])
        if block_distances.all() or block_distances.sum() > 0.2 * 512:
            return False
        return 5 * edit_distance(lines[a], lines[b]) <= max(
            len(lines[a]), len(lines[b])
        )

    lines_by_doc = [(text or "").split("\n") for text in texts]
    positions = [
        (d, n)
        for d, doc_lines in enumerate(lines_by_doc)
        for n, line in enumerate(doc_lines)
        if normalise(line)
    ]
    lines = [normalise(lines_by_doc[doc_id][line_no]) for doc_id, line_no in positions]
    fingerprints = compute_fingerprints(lines)
    labels = label_connected_components(len(lines), is_near_duplicate)
    duplicates = {positions[i] for i, label in enumerate(labels) if label < i}
    for doc_id, text in enumerate(texts):
        kept_lines = [
            line
            for line_no, line in enumerate(lines_by_doc[doc_id])
            if (doc_id, line_no) not in duplicates
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines_by_doc[doc_id]) - len(
            kept_lines
        )


@pytest.mark.parametrize(
    "tile", [TileSize(), TileSize(members=16)], ids=["whole", "tiled"]
)
def test_dedup_lines_matches_brute_force(spark, tile):
    rng = random.Random(1)
    bases = [generate_words(rng, size) for size in (1, 3, 20, 40, 60, 90)]

    def generate_line():
        base = rng.choice([*bases, generate_words(rng, 12)])
        words = rng.choice(
            [
                base,
                base[::-1],
                *[replace_random_words(rng, base, min(len(base), 2))] * 4,
            ]
        )
        return rng.choice([" ", " ", ", "]).join(words) + rng.choice(["", ".", "\r"])

    texts = [
        "\n".join(
            rng.choice([generate_line(), generate_line(), "", "--"]) for _ in range(8)
        )
        for _ in range(70)
    ]
    texts += EDGE_CASE_TEXTS * 2
    assert_rows(
        dedup_lines(make_documents_df(spark, enumerate(texts)), tile=tile),
        brute_force(texts),
    )


def test_removes_typo_variants_and_keeps_unrelated_or_reordered_lines(spark):
    rng = random.Random(2)
    lines = [generate_words(rng, 120) for _ in range(100)]
    variants = {
        "original": lines,
        "typo": [replace_random_words(rng, words, 1) for words in lines],
        "reordered": [words[::-1] for words in lines],
        "unrelated": [replace_random_words(rng, words, 60) for words in lines],
    }
    texts = ["\n".join(map(" ".join, doc_lines)) for doc_lines in variants.values()]
    result = (
        dedup_lines(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    removed_counts = dict(zip(variants, (row.n_removed for row in result), strict=True))
    assert removed_counts.pop("typo") >= 95 and not any(removed_counts.values())


def test_removes_typical_length_duplicates_with_one_changed_word(spark):
    rng = random.Random(8)
    lines = [generate_words(rng, 20) for _ in range(200)]
    texts = [
        "\n".join(map(" ".join, doc_lines))
        for doc_lines in (lines, [replace_random_words(rng, x, 1) for x in lines])
    ]
    removed_counts = dict(
        rows_of(dedup_lines(make_documents_df(spark, enumerate(texts))).drop("text"))
    )
    assert removed_counts[0] == 0 and removed_counts[1] >= 185


def test_deduplicates_document_with_many_lines(spark):
    rng = random.Random(3)
    lines = [" ".join(generate_words(rng, 4)) for _ in range(3000)]
    result_df = dedup_lines(make_documents_df(spark, [(1, "\n".join(lines * 20))]))
    assert_rows(result_df, [(1, "\n".join(lines), 57_000)])


def test_distinguishes_very_long_lines_sharing_a_small_vocabulary(spark):
    rng = random.Random(4)
    vocabulary = generate_words(rng, 200)
    first, second = (rng.choices(vocabulary, k=200_000) for _ in range(2))
    texts = [
        " ".join(words)
        for words in (first, second, replace_random_words(rng, first, 200))
    ]
    result_df = dedup_lines(make_documents_df(spark, enumerate(texts)))
    assert_rows(result_df.drop("text"), [(0, 0), (1, 0), (2, 1)])


@pytest.mark.parametrize("n_words", [1000, 5000, 50_000])
def test_removes_long_duplicates_with_up_to_five_percent_of_words_changed(
    spark, n_words
):
    # The lines and their corrupted copies are synthetic test data.
    rng = random.Random(n_words)
    lines = {percent: generate_words(rng, n_words) for percent in range(1, 6)}
    copies = [
        replace_random_words(rng, words, n_words * percent // 100)
        for percent, words in lines.items()
    ]
    texts = [
        "\n".join(map(" ".join, doc_lines)) for doc_lines in (lines.values(), copies)
    ]
    assert_rows(
        dedup_lines(make_documents_df(spark, enumerate(texts))).drop("text"),
        [(0, 0), (1, 5)],
    )


@pytest.mark.parametrize(
    "tile", [TileSize(), TileSize(members=2)], ids=["whole", "tiled"]
)
def test_removes_shifted_long_duplicates_and_keeps_partial_overlaps(spark, tile):
    # The lines and their corrupted copies are synthetic test data.
    rng = random.Random(9)
    words = generate_words(rng, 3000)
    shifted = generate_words(rng, 333) + replace_random_words(rng, words, 90)
    half_shared = words[:1500] + generate_words(rng, 1500)
    lines = [
        words,
        shifted,
        replace_random_words(rng, words, 90)[201:],
        half_shared,
        words[1500:] + words[:1500],
    ]
    result_df = dedup_lines(
        make_documents_df(spark, enumerate(map(" ".join, lines))), tile=tile
    )
    assert_rows(result_df.drop("text"), [(0, 0), (1, 1), (2, 1), (3, 0), (4, 0)])


def test_removes_duplicates_with_an_appended_word_across_line_lengths(spark):
    rng = random.Random(10)
    sizes = [*range(2030, 2060, 3), *range(20_460, 20_490, 3)]
    lines = [" ".join(generate_words(rng, size // 4))[:size] for size in sizes]
    texts = ["\n".join(lines), "\n".join(f"{line} another" for line in lines)]
    result_df = dedup_lines(make_documents_df(spark, enumerate(texts)))
    assert_rows(result_df.drop("text"), [(0, 0), (1, len(lines))])


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (2, "Ab!\nCd\ncd"),
        (2, "Ab!\nCd\ncd"),
        (None, "ab"),
        (3, "CD\n--"),
        (4, ""),
        (5, None),
    ]
    expected = [(2, "Cd"), (2, "Cd"), (None, "ab"), (4, ""), (5, None)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = dedup_lines(docs_df, removed_column=None, drop_emptied=True)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(
        result_df, rows_of(with_conflicting_columns(make_documents_df(spark, expected)))
    )


def test_narrower_blocks_detect_short_near_duplicate_lines(spark):
    rng = random.Random(6)
    lines = [generate_words(rng, 20) for _ in range(100)]
    texts = [
        "\n".join(map(" ".join, doc_lines))
        for doc_lines in (lines, [replace_random_words(rng, x, 1) for x in lines])
    ]
    config = LineSimilarityConfig(blocks=32, block_bytes=2)
    removed_counts = dict(
        rows_of(
            dedup_lines(make_documents_df(spark, enumerate(texts)), config).drop("text")
        )
    )
    assert removed_counts[0] == 0 and removed_counts[1] >= 95


def test_rejects_fingerprint_size_not_a_multiple_of_8_bytes():
    with pytest.raises(ValueError, match="multiple of 8"):
        LineSimilarityConfig(blocks=3)
