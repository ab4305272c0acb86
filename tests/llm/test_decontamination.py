"""Test the suffix automaton and contamination search against a brute-force n-gram scan."""

import math
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from linewise.llm.benchmark_index import MatchThresholds
from linewise.llm.decontamination import SHARD_BYTES, decontaminate, find_contamination
from linewise.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.mark.parametrize("seed", range(5))
def test_automaton_longest_matches_agree_with_brute_force(seed):
    rng = random.Random(seed)
    items = [bytes(rng.choices(range(3), k=rng.randint(0, 25))) for _ in range(8)] + [
        b"\0\1\2"
    ]
    stream = b"".join(rng.choice(items)[rng.randint(0, 9) :] for _ in range(200))
    symbols = np.array(list(stream))
    run_bounds = np.array([0]), np.array([len(stream)])
    _, lengths = SuffixAutomaton(items).longest_matches(symbols, *run_bounds)
    assert lengths.tolist() == [
        max(
            n
            for n in range(min(end, 25) + 1)
            if any(stream[end - n : end] in item for item in items)
        )
        for end in range(1, len(stream) + 1)
    ]


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items, thresholds):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, words_of(item)) for item_id, item in items if words_of(item)
    ):
        size = min(thresholds.words, math.ceil(thresholds.coverage * len(item)))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize(
    ("limits", "shard_bytes"),
    [
        (MatchThresholds(), SHARD_BYTES),
        (MatchThresholds(), 500),
        (MatchThresholds(7, Fraction(2, 3)), SHARD_BYTES),
    ],
)
def test_contamination_report_matches_brute_force(spark, limits, shard_bytes):
    rng = random.Random(4)

    def generate_text(n_words):
        separators = rng.choices([" ", ", ", "\n", "_"], k=n_words)
        return "".join(rng.choice("abAÉé7") + separator for separator in separators)

    items = [
        (item_id, generate_text(rng.choice([3, 4, 9, 10, 11, 40])))
        for item_id in range(5, 30)
    ]
    items += [
        items[0],
        (6, generate_text(12)),
        (None, generate_text(15)),
        (40, items[2][1]),
        (41, None),
        (42, "?"),
    ]
    items += [(43, "Lonely")]
    texts = [
        generate_text(rng.randint(0, 20))
        + rng.choice(items[:29])[1][rng.randint(0, 9) :]
        + generate_text(3)
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(40_000) + "lonely",
        items[1][1][:9],
        items[1][1][9:],
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    report = find_contamination(
        with_conflicting_columns(make_documents_df(spark, rows)),
        make_benchmark_df(spark, items),
        limits,
        shard_bytes=shard_bytes,
    ).collect()

    assert len(report) == len(rows)
    for row in report:
        hit_positions = [
            pos for start, length in row.spans for pos in range(start, start + length)
        ]
        expected = brute_force(dict(rows)[row.doc_id], items, limits)
        assert (row.n_words, hit_positions, row.item_ids) == expected
        assert row.n_hit == len(hit_positions)


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 12])
def test_removes_contaminated_spans_and_preserves_clean_documents(spark, shard_bytes):
    benchmark_df = make_benchmark_df(spark, [(1, "one two three"), (2, "héllo there")])
    partly_contaminated = "So é, ONE two—no: One, two\nthree! Then a b c héllo there."
    contaminated_rows = [(1, partly_contaminated), (2, "one two three x")]
    clean_rows = [(3, "one two"), (3, "one two"), (4, None), (None, "")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, contaminated_rows + clean_rows)
    )
    expected_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "So é, ONE two—no: ! Then a b c ."), *clean_rows])
    )
    assert_rows(
        decontaminate(docs_df, benchmark_df, shard_bytes=shard_bytes),
        rows_of(expected_df),
    )


def test_removes_matches_created_by_span_removal(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "one two"), (2, "x y")])
    docs_df = make_documents_df(
        spark, [(1, "a x y b"), (2, "a one x y two b")]
    ).coalesce(1)
    assert_rows(
        decontaminate(docs_df, benchmark_df, max_hit_share=1),
        [(1, "a  b"), (2, "a  b")],
    )


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 10])
def test_removes_nested_matches_regardless_of_shard_count(spark, shard_bytes):
    benchmark_df = make_benchmark_df(spark, [(n, f"a{n} b{n}") for n in range(6)])
    nested_spans = [
        f"a{n} a{m} a{n} b{n} b{m} b{n}" for n in range(6) for m in range(6)
    ]
    texts = [f"s t u {span} v w x" for span in nested_spans] + [
        f"{span} v w x" for span in nested_spans
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts), (0, texts[0])])
    expected = [(n, "s t u  v w x") for n in [0, *range(len(nested_spans))]]
    assert_rows(decontaminate(docs_df, benchmark_df, shard_bytes=shard_bytes), expected)
    assert_rows(
        decontaminate(docs_df.limit(0), benchmark_df, shard_bytes=shard_bytes), []
    )


def test_empty_benchmark_yields_no_matches(spark):
    report_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert rows_of(report_df) == [(1, 2, 0, [], [])]
