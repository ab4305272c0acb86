"""Exact token counts from a tokenizer compiled to two finite-state transducers.

The first splits texts into pieces, and the second counts the tokens in each distinct piece.
Counting is a column expression, so it needs no shuffle, and token ids are never materialized.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linewise.llm.arrays import segment_sums
from linewise.llm.batches import map_texts, broadcast_by_value
from linewise.llm.merge_transducer import MergeTransducer
from linewise.llm.splitter import PreTokenizer
from linewise.llm.vocabulary import Vocabulary

_MAX_BATCH_BYTES = 2 << 20


class TokenCounter:
    """Counts tokens exactly as ``tokenizers`` does. The transducers are compiled on first use."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merges = vocabulary.merges
        self._added = list(vocabulary.added)

    @cached_property
    def _transducers(self) -> tuple[PreTokenizer, MergeTransducer]:
        return PreTokenizer(self._added), MergeTransducer(self._merges)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokenizer, merge_transducer = self._transducers
        pieces, piece_counts = pre_tokenizer.split(texts)
        encoded = pc.dictionary_encode(pieces)
        is_added_token = pc.is_in(
            encoded.dictionary, pa.array(self._added, pieces.type)
        )
        token_counts = np.where(
            is_added_token, 1, merge_transducer.count(encoded.dictionary)
        )
        return segment_sums(token_counts[np.asarray(encoded.indices)], piece_counts)


def with_token_counts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    count_column: str = "n_tokens",
) -> DataFrame:
    """Add a column with each text's token count, without truncation or BOS/EOS tokens.

    Each occurrence of an added token counts as one token. Null and empty texts have a count of 0.
    Rows are processed independently, including duplicates, and empty input yields empty output.
    An existing ``count_column`` is overwritten; all other columns are unchanged, including nulls.
    """
    counter = broadcast_by_value(docs.sparkSession, TokenCounter(vocabulary))
    counts = map_texts(
        lambda texts: pa.array(counter.value.count(texts)), "bigint", text_column
    )
    return docs.withColumn(count_column, counts)
