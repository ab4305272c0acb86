"""Test the transducers and the piece cache against the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers.models import BPE

from linewise.llm.merge_transducer import MergeTransducer
from linewise.llm.token_counts import TokenCounter, with_token_counts
from linewise.llm.token_ids import TokenEncoder
from linewise.llm.vocabulary import Vocabulary
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"'''   strvemldSx1٣.-\n\t\r\x0b\x1c\x85\xa0 é語😀́",
    "<|endoftext|>",
    "<|",
    "the",
]


@pytest.fixture(scope="module")
def agrees(vocabulary, library_ids):
    counter = TokenCounter(vocabulary)
    encoder = TokenEncoder(vocabulary)

    def assert_matches_reference(texts):
        expected = [library_ids(text) for text in texts]
        batch = pa.array(texts, pa.string())
        ids, counts = encoder.encode(batch)
        assert ids.tolist() == [
            token_id for token_ids in expected for token_id in token_ids
        ]
        assert counts.tolist() == counter.count(batch).tolist() == [*map(len, expected)]

    return assert_matches_reference


@settings(max_examples=300, database=None, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_tokenization_of_arbitrary_text_matches_reference(agrees, texts):
    agrees(texts)


def test_state_maps_compose_across_many_chunks(agrees):
    rng = random.Random(0)
    units = ["a", "-", "ab", "0", " ", "\n", "'s", "é", "語", "😀", "abc", "=-"]
    agrees([prefix + unit * 1777 + "x" for unit in units for prefix in ("", " ", "q")])
    alphabets = FRAGMENTS, "etaoin", "01", "-=*"
    agrees(["".join(rng.choices(symbols, k=40_000)) for symbols in alphabets])


def test_character_classes_match_reference_across_unicode_planes(agrees):
    code_points = [*range(0x3100), *range(0xE000, 0x110000, 97)]
    agrees(
        [
            f"a{chr(code_point)}1{chr(code_point)} {chr(code_point)}!"
            for code_point in code_points
        ]
    )


@pytest.mark.parametrize("seed", range(5))
def test_counts_match_reference_for_random_merges_with_small_state_cache(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 9:
            merges.append((left, right))
            tokens.append(left + right)
    reference_bpe = BPE(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    transducer = MergeTransducer(merges, max_states=10)
    for _ in range(3):
        pieces = [
            "".join(rng.choices(tokens, k=rng.randint(1, 40))) for _ in range(100)
        ]
        expected = [len(reference_bpe.tokenize(piece)) for piece in pieces]
        assert transducer.count(pa.array(pieces)).tolist() == expected


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="new token"):
        MergeTransducer([("a", "b"), ("a", "b")])


def test_counts_tokens_for_every_row_and_preserves_columns(
    spark, vocabulary, library_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x<|endoftext|>"),
        (8, "It's 42. " * 200_000),
    ] * 2
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "n_tokens", lit("old")
    )
    result_df = with_token_counts(docs_df, vocabulary)
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df.select("doc_id", "n_tokens"),
        [(doc_id, len(library_ids(text))) for doc_id, text in rows],
    )
