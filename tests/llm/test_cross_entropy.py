"""Test cross-entropy difference against reference models refitted for each document."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from linewise.llm.cross_entropy import CHUNK_BYTES, cross_entropy_difference
from linewise.llm.sharded_counts import compress_columns, decompress_columns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)


def test_column_compression_round_trips():
    columns = [[], [0, 0], [255, 256], [-(2**63), 2**63 - 1, -1]]
    compressed = compress_columns(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in decompress_columns(compressed)] == columns


def brute_force(texts, in_target):
    doc_words = [
        re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower()) for text in texts
    ]
    target_counts = Counter(
        word
        for words, is_target in zip(doc_words, in_target)
        if is_target
        for word in words
    )
    vocab = {word for word, count in target_counts.items() if count >= 2}
    sequences = [
        ["<end>", *(w if w in vocab else "<unknown>" for w in words), "<end>"]
        for words in doc_words
    ]

    def cross_entropy(sequence, corpus, n_target_tokens):
        bigram_counts = Counter(pair for tokens in corpus for pair in pairwise(tokens))
        unigram_counts = Counter(token for tokens in corpus for token in tokens[1:])
        scale = n_target_tokens / max(unigram_counts.total(), 1)
        bits = 0
        for context, word in pairwise(sequence):
            unigram = (scale * unigram_counts[word] + 0.5) / (
                n_target_tokens + 0.5 * (len(vocab) + 2)
            )
            bigram = (scale * bigram_counts[context, word] + 100 * unigram) / (
                scale * unigram_counts[context] + 100
            )
            bits -= math.log2(0.7 * bigram + 0.3 * unigram)
        return bits / (len(sequence) - 1)

    for i, sequence in enumerate(sequences):
        target = [
            tokens for j, tokens in enumerate(sequences) if j != i and in_target[j]
        ]
        n_target_tokens = sum(len(tokens) - 1 for tokens in target)
        losses = [
            cross_entropy(sequence, corpus, n_target_tokens)
            for corpus in (target, sequences[:i] + sequences[i + 1 :])
        ]
        yield len(sequence) - 1, *losses, losses[0] - losses[1]


@pytest.mark.parametrize("chunk_bytes", [CHUNK_BYTES, 900])
def test_losses_match_brute_force_and_favour_target_domain(spark, chunk_bytes):
    rng = random.Random(0)
    common, *topics = (generate_words(rng, 30) for _ in range(3))
    texts = [
        " ".join(rng.choices(common + topics[n % 2], k=40) + [f"Rare{n}."])
        for n in range(60)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (4, texts[4]), (None, texts[1])]
    scored_rows = cross_entropy_difference(
        with_conflicting_columns(make_documents_df(spark, rows)),
        col("doc_id") % 4 == 0,
        chunk_bytes=chunk_bytes,
    ).collect()

    ids, all_texts = zip(*rows, strict=True)
    in_target = [n is not None and n % 4 == 0 for n in ids]
    expected = dict(zip(ids, brute_force(all_texts, in_target), strict=True))
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row[2:] == pytest.approx(expected[row.doc_id])
    scores = {row.doc_id: row.score for row in scored_rows}
    assert max(scores[n] for n in range(2, 60, 4)) < min(
        scores[n] for n in range(1, 60, 2)
    )


@pytest.mark.parametrize("texts", [["a b a", "b"], [None, ""]])
def test_scores_are_zero_when_target_is_empty(spark, texts):
    scored_df = cross_entropy_difference(
        make_documents_df(spark, enumerate(texts)), lit(False)
    )
    assert [row.score for row in scored_df.collect()] == [0, 0]
