"""Score documents by their cross-entropy difference under two bigram language models.

The target model is trained on the documents flagged as in-domain, the background model on all
documents. Both use the same vocabulary, smoothing and (after scaling) training size, so their
losses differ only where the corpora do. See Moore and Lewis, "Intelligent Selection of Language
Model Training Data", ACL 2010.

Neither the vocabulary nor the counts are pruned or broadcast. The corpus is split into chunks,
which look up first their word ids and then their n-gram counts from the shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from linewise.llm.arrays import (
    slice_by_budget,
    mix64,
    sizes_to_offsets,
    segment_ids,
    segment_sums,
)
from linewise.llm.batches import list_array, split_batch_by_bytes, text_or_empty
from linewise.llm.scratch import ScratchDir
from linewise.llm.sharded_counts import (
    PACKETS_SCHEMA,
    reply_to_packets,
    build_packets,
    decode_replies,
    compress_columns,
    decompress_columns,
)
from linewise.llm.words import ALPHANUMERIC_TABLE, Words

CHUNK_BYTES = 4 << 20

# Reserved ids: the empty context of a unigram, end-of-text, and out-of-vocabulary words.
_NO_CONTEXT, _END, _UNKNOWN, _FIRST_WORD = range(4)
_SCORING_BATCH_SIZE = 1 << 15
_CHUNKS_SCHEMA = (
    "ids array<bigint>, tokens binary, words binary, n_tokens bigint, n_target bigint,"
    " n_words bigint"
)
_SCORES_SCHEMA = "id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double"


@dataclass(frozen=True)
class SmoothingConfig:
    """Vocabulary cutoff and smoothing parameters shared by both models.

    Attributes:
        min_count: Minimum frequency in the target corpus for a word to enter the vocabulary.
        added_count: Pseudocount added to every unigram count.
        prior_count: Weight of the unigram prior within each context.
        bigram_weight: Interpolation weight of the bigram estimate; the unigram gets the remainder.
    """

    min_count: int = 2
    added_count: float = 0.5
    prior_count: float = 100.0
    bigram_weight: float = 0.7

    def losses(
        self, counts: np.ndarray, total: np.ndarray, vocab_size: int
    ) -> np.ndarray:
        """Return each token's loss in bits, given rows of bigram, word and context counts."""
        bigram_counts, word_counts, context_counts = counts
        p_unigram = (word_counts + self.added_count) / (
            total + self.added_count * vocab_size
        )
        p_bigram = (bigram_counts + self.prior_count * p_unigram) / (
            context_counts + self.prior_count
        )
        return -np.log2(
            self.bigram_weight * p_bigram + (1 - self.bigram_weight) * p_unigram
        )


@dataclass(frozen=True)
class _CorpusStats:
    """Token counts of the target and full corpora, and the vocabulary size."""

    target: int
    background: int
    vocabulary: int


def _count_by_target_flag(
    indices: np.ndarray, in_target: np.ndarray, n_keys: int
) -> np.ndarray:
    """Count the occurrences of each key inside and outside the target corpus."""
    return np.array(
        [
            np.bincount(indices[mask], minlength=n_keys)
            for mask in (in_target, ~in_target)
        ]
    )


def _encode_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Encode texts as 1-based indices into the chunk's sorted word hashes; 0 is end-of-text."""
    words = Words(pc.utf8_lower(docs["text"]), ALPHANUMERIC_TABLE)
    hashes, indices = np.unique(words.hashes(), return_inverse=True)
    in_target = np.asarray(docs["in_target"])
    doc_lengths = words.counts + 1
    counts = _count_by_target_flag(
        indices, np.repeat(in_target, words.counts), len(hashes)
    )
    tokens = np.insert(indices + 1, sizes_to_offsets(words.counts)[1:], 0)
    return pa.record_batch(
        {
            "ids": list_array(docs["id"], np.array([len(docs)])),
            "tokens": [
                compress_columns(tokens, doc_lengths, in_target.astype(np.int64))
            ],
            "words": [
                compress_columns(np.diff(hashes.view(np.int64), prepend=0), *counts)
            ],
            "n_tokens": [doc_lengths.sum()],
            "n_target": [doc_lengths[in_target].sum()],
            "n_words": [len(hashes)],
        }
    )


def _encode_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(_encode_chunk, split_batch_by_bytes(batch, "text", chunk_bytes))


def _build_word_packets(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Range-partition words by hash, so that the replies come back in sorted order."""
    for batch in batches:
        for chunk, packed in zip(batch["chunk"], batch["words"]):
            deltas, *counts = decompress_columns(packed.as_py())
            hashes = np.cumsum(deltas)
            shard_ids = (hashes.view(np.uint64) >> 32).view(np.int64) * shards >> 32
            if len(hashes):
                yield from build_packets(
                    chunk.as_py(), shard_ids, hashes, np.array(counts[:1])
                ).to_batches()


def _assign_word_ids(
    shards: int, min_count: int, shard: int, totals: np.ndarray
) -> tuple[list, int]:
    """Assign ids to a shard's vocabulary words, most frequent first for better compression."""
    n_in_vocab = np.count_nonzero(totals[0] >= min_count)
    if _FIRST_WORD + n_in_vocab * shards >= 1 << 31:
        raise OverflowError("the vocabulary needs more than 31 bits; raise min_count")
    ids = np.full(totals.shape[1], _UNKNOWN)
    top_indices = np.argsort(-totals[0], kind="stable")[:n_in_vocab]
    ids[top_indices] = _FIRST_WORD + np.arange(n_in_vocab) * shards + shard
    return [ids], n_in_vocab


class _ChunkNgrams:
    """A chunk's n-grams, encoded with global vocabulary ids.

    Attributes:
        sizes: The number of tokens in each document.
        in_target: Whether each document is in the target corpus.
        keys: The distinct unigrams and bigrams, sorted by shard.
        shards: The shard of each key.
        places: Two rows of indices into ``keys``: each token's bigram and its unigram.
    """

    def __init__(self, chunk: pa.Table, word_replies: pa.Table, shards: int) -> None:
        tokens, self.sizes, in_target = decompress_columns(chunk["tokens"][0].as_py())
        self.in_target = in_target > 0
        word_ids = (
            decode_replies(word_replies)[0]
            if len(word_replies)
            else np.empty(0, np.int64)
        )
        ids = np.append(_END, word_ids)
        # Each end-of-text token serves as the context for the next document's first word.
        bigrams = np.roll(ids[tokens], 1) << 32 | ids[tokens]
        keys, indices = np.unique(
            np.append(bigrams, _NO_CONTEXT << 32 | ids), return_inverse=True
        )
        shard_ids = (mix64(keys) % shards).astype(np.min_scalar_type(shards))
        order = np.argsort(shard_ids, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        self.keys = keys[order]
        self.shards = shard_ids[order].astype(np.int64)
        self.places = inverse_order[
            [indices[: len(tokens)], indices[len(tokens) :][tokens]]
        ]

    def packets(self, chunk: int) -> pa.Table:
        """Partition the chunk's n-gram counts into per-shard packets."""
        in_target = np.tile(np.repeat(self.in_target, self.sizes), 2)
        counts = _count_by_target_flag(self.places.ravel(), in_target, len(self.keys))
        return build_packets(chunk, self.shards, self.keys, counts)


def _mean_losses(
    key_indices: np.ndarray,
    doc_lengths: np.ndarray,
    in_target: np.ndarray,
    totals: np.ndarray,
    stats: _CorpusStats,
    smoothing: SmoothingConfig,
) -> list[np.ndarray]:
    """Return each document's leave-one-out loss under both models, in bits per token."""
    doc_indices = segment_ids(doc_lengths)
    offsets = sizes_to_offsets(doc_lengths)
    _, inverse, term_freqs = np.unique(
        doc_indices << 32 | key_indices, return_inverse=True, return_counts=True
    )
    # The context is the previous token; a document's first token uses its own end-of-text token.
    prev_indices = np.arange(-1, len(doc_indices) - 1)
    prev_indices[offsets[:-1]] = offsets[1:] - 1

    def with_context_counts(counts: np.ndarray) -> np.ndarray:
        return np.vstack([counts, counts[1, prev_indices]])

    doc_counts = term_freqs[inverse]
    target_totals = totals[0][key_indices]
    target_counts = with_context_counts(
        target_totals - doc_counts * in_target[doc_indices]
    )
    background_counts = with_context_counts(
        target_totals + totals[1][key_indices] - doc_counts
    )
    target_sizes = stats.target - doc_lengths * in_target
    scale = target_sizes / np.maximum(stats.background - doc_lengths, 1)
    return [
        segment_sums(
            smoothing.losses(counts, target_sizes[doc_indices], stats.vocabulary),
            doc_lengths,
        )
        / doc_lengths
        for counts in (target_counts, background_counts * scale[doc_indices])
    ]


def _score_chunk(
    chunk: pa.Table,
    replies: pa.Table,
    shards: int,
    stats: _CorpusStats,
    smoothing: SmoothingConfig,
) -> pa.Table:
    ngrams = _ChunkNgrams(chunk, replies.filter(replies["of_words"]), shards)
    totals = decode_replies(replies.filter(pc.invert(replies["of_words"])))
    offsets = sizes_to_offsets(ngrams.sizes)
    losses = np.empty((2, len(ngrams.sizes)))
    for doc_slice in slice_by_budget(ngrams.sizes, _SCORING_BATCH_SIZE):
        key_indices = ngrams.places[
            :, offsets[doc_slice.start] : offsets[doc_slice.stop]
        ]
        doc_lengths = ngrams.sizes[doc_slice]
        in_target = ngrams.in_target[doc_slice]
        losses[:, doc_slice] = _mean_losses(
            key_indices, doc_lengths, in_target, totals, stats, smoothing
        )
    return pa.table(
        [chunk["ids"][0].values, ngrams.in_target, ngrams.sizes, *losses],
        names=["id", "in_target", "n_tokens", "target_loss", "background_loss"],
    )


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    smoothing: SmoothingConfig = SmoothingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Score every document; a lower score means it is more similar to the target corpus.

    Tokens are the lower-cased words of the untruncated text, plus an end-of-text token. A
    document's own counts are excluded from both models, so being in the target gives it no
    advantage. Every row is counted and scored, including duplicates and rows with a null id, and
    identical rows get identical scores. Null or empty text yields only the end-of-text token, and
    a null ``in_target`` is treated as false. If the target is empty, all scores are zero. Other
    columns are ignored, and empty input produces no rows.

    Args:
        docs: The documents. To use a separate target corpus, union it with them.
        in_target: True for documents in the target corpus.
        smoothing: Vocabulary cutoff and smoothing parameters.
        id_column: Name of the integer id column.
        text_column: Name of the text column.
        chunk_bytes: Bytes of text a task processes at once; each takes about 40 bytes of memory.
            Shards are sized to match. Does not affect the result.

    Returns:
        The id column, ``in_target``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits
        per token, and ``score``, which is ``target_loss - background_loss``.
    """
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
        coalesce(in_target, lit(False)).alias("in_target"),
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    with ScratchDir(docs.sparkSession, "cross-entropy") as scratch:
        chunks = texts.mapInArrow(partial(_encode_chunks, chunk_bytes), _CHUNKS_SCHEMA)
        chunks = scratch.store(
            chunks.withColumn("chunk", monotonically_increasing_id())
        )
        sums = [zeroifnull(F.sum(name)) for name in ("n_words", "n_tokens", "n_target")]
        n_words, n_tokens, n_target = chunks.agg(*sums).first()
        word_shards, ngram_shards = (
            max(4 * n_keys // chunk_bytes, parallelism)
            for n_keys in (n_words, n_tokens)
        )

        word_packets = chunks.select("chunk", "words").mapInArrow(
            partial(_build_word_packets, word_shards), PACKETS_SCHEMA
        )
        assign_ids = partial(_assign_word_ids, word_shards, smoothing.min_count)
        word_ids = scratch.store(reply_to_packets(word_packets, assign_ids))
        n_in_vocab = (
            word_ids.select("shard", "reported")
            .distinct()
            .agg(F.sum("reported"))
            .first()[0]
        )
        stats = _CorpusStats(
            n_target, n_tokens, len((_END, _UNKNOWN)) + (n_in_vocab or 0)
        )

        tokens_by_chunk = chunks.select("chunk", "ids", "tokens").groupBy("chunk")
        ngram_packets = tokens_by_chunk.cogroup(word_ids.groupBy("chunk")).applyInArrow(
            lambda chunk, ids: _ChunkNgrams(chunk, ids, ngram_shards).packets(
                chunk["chunk"][0].as_py()
            ),
            PACKETS_SCHEMA,
        )
        ngram_counts = scratch.store(
            reply_to_packets(ngram_packets, lambda _, totals: (totals, 0))
        )

        replies = word_ids.withColumn("of_words", lit(True)).union(
            ngram_counts.withColumn("of_words", lit(False))
        )
        losses = tokens_by_chunk.cogroup(replies.groupBy("chunk")).applyInArrow(
            lambda chunk, chunk_replies: _score_chunk(
                chunk, chunk_replies, ngram_shards, stats, smoothing
            ),
            _SCORES_SCHEMA,
        )
        score = col("target_loss") - col("background_loss")
        return scratch.keep(
            losses.withColumn("score", score).withColumnRenamed("id", id_column)
        )
