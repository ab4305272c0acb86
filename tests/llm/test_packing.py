"""Test the packing plan and the round trip between documents and packed sequences."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from linewise.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    place_pieces,
    plan_packs,
)
from tests.compare import assert_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)


def pack_histogram(histogram, capacity):
    packs = defaultdict(list)
    for length, _, n_packs, first_id, offset in plan_packs(histogram, capacity):
        for sequence_id in range(first_id, first_id + n_packs):
            assert sum(packs[sequence_id]) == offset
            packs[sequence_id].append(length)
    return [packs[sequence_id] for sequence_id in range(len(packs))]


def test_assigns_each_length_to_shortest_pack_that_fits():
    assert pack_histogram({8: 1, 6: 1, 5: 1, 2: 2, 1: 1}, 10) == [
        [8],
        [6, 2],
        [5, 2, 1],
    ]


def test_equal_lengths_share_packs():
    assert pack_histogram({3: 7}, 10) == [[3, 3, 3], [3, 3], [3, 3]]


def test_plan_places_all_pieces_and_stays_small_for_large_counts():
    rng = random.Random(0)
    histogram = Counter(int(rng.lognormvariate(4, 1)) % 128 + 1 for _ in range(20_000))
    packs = pack_histogram(histogram, 128)
    assert Counter(length for pack in packs for length in pack) == histogram
    assert max(map(sum, packs)) == 128 and sum(map(sum, packs)) > 0.98 * 128 * len(
        packs
    )
    assert (
        len(plan_packs({length: n * 10**9 for length, n in histogram.items()}, 128))
        < 2000
    )


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_length(length):
    with pytest.raises(ValueError, match="cannot be packed"):
        plan_packs({length: 1}, 10)


def test_sequences_contain_every_token_exactly_once(spark, vocabulary, library_ids):
    rng = random.Random(1)
    texts = [
        " ".join(generate_words(rng, rng.randint(1, 70))) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (3, texts[3]), (None, "a<|endoftext|>b")]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_documents_df(spark, rows)),
        vocabulary,
        sequence_length=48,
    )
    placed_df = place_pieces(
        with_conflicting_columns(pieces_df).withColumn("offset", lit("old")), 48
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(placed_df, 48, 7).collect()
    }

    actual = Counter()
    for piece in placed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id, piece.start, piece.doc_tokens, piece.rank, *ids] += 1
    tokenized_docs = [(doc_id, [*library_ids(text), 0]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, len(ids), "rank", *ids[start : start + 48])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 48)
    )
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 48 - row.n_tokens
        assert (
            np.frombuffer(row.ids, "<u4")[sum(row.lengths) :].tolist() == [7] * padding
        )


def test_placement_of_equal_length_pieces_is_independent_of_partitioning(
    spark, tiny_blocks
):
    pieces_df = spark.range(3000).select(
        col("id").alias("doc_id"), lit(0).alias("start"), lit(4).alias("length")
    )
    placed_df = place_pieces(pieces_df, 12)
    expected = [
        (sequence_id, offset) for sequence_id in range(1000) for offset in (0, 4, 8)
    ]
    assert_rows(placed_df.select("sequence_id", "offset"), expected)
    assert_rows(place_pieces(pieces_df.repartition(7), 12), rows_of(placed_df))
