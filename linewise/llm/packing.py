"""Pack documents into training sequences using shortest-pack-first histogram packing.

The plan is built from the histogram of piece lengths, so its size is bounded by the sequence length
rather than the corpus size. Pieces are then joined to the plan by length and rank within that length.
See Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from linewise.llm.arrays import (
    split_spans,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from linewise.llm.batches import (
    binary_array,
    split_batch_by_bytes,
    broadcast_by_value,
    text_or_empty,
)
from linewise.llm.scratch import ScratchDir
from linewise.llm.token_ids import ID_DTYPE, TokenEncoder
from linewise.llm.vocabulary import Vocabulary
from linewise.operators.blocks import (
    BLOCK,
    PrefixAggregate,
    Ordering,
    block_size,
    with_prefix_aggregates,
)
from linewise.operators.joins import BROADCAST_ROW_LIMIT

SEQUENCE_LENGTH = 1024

_MAX_BATCH_BYTES = 2 << 20
_MIN_RANK_BLOCKS = 256


class Placement(NamedTuple):
    """Assigns ``copies`` equal-length pieces with consecutive ranks to consecutive sequences."""

    length: int
    first_rank: int
    copies: int
    first_sequence: int
    offset: int


class _PackPattern(NamedTuple):
    """Consecutive sequences with the same piece lengths so far, each holding ``used`` tokens."""

    used: int
    first_sequence: int
    copies: int


def plan_packs(histogram: Mapping[int, int], sequence_length: int) -> list[Placement]:
    """Assign pieces, longest first, to the shortest packs that have room for them.

    If no pack has room, open only as many new packs as the remaining pieces of that length need.
    """
    patterns: list[_PackPattern] = []
    placements, n_sequences = [], 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        if not 0 < length <= sequence_length:
            raise ValueError(
                f"a piece of {length} tokens cannot be packed into {sequence_length}"
            )
        rank = 0
        while rank < n_pieces:
            if patterns and patterns[0].used + length <= sequence_length:
                used, first_sequence, available = heapq.heappop(patterns)
            else:
                used, first_sequence = 0, n_sequences
                available = -(-(n_pieces - rank) // (sequence_length // length))
                n_sequences += available
            copies = min(available, n_pieces - rank)
            placements.append(Placement(length, rank, copies, first_sequence, used))
            heapq.heappush(
                patterns, _PackPattern(used + length, first_sequence, copies)
            )
            if copies < available:
                heapq.heappush(
                    patterns,
                    _PackPattern(used, first_sequence + copies, available - copies),
                )
            rank += copies
    return placements


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into full-length pieces and a remainder.

    A null or empty text produces only ``end_id``. Rows are processed independently, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens``
        and ``ids``, a binary value of little-endian unsigned 32-bit integers.
    """
    encoder = broadcast_by_value(docs.sparkSession, TokenEncoder(vocabulary))

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = encoder.value.encode(batch["text"])
        ids = np.insert(ids, sizes_to_offsets(counts)[1:], end_id)
        doc_tokens = counts + 1
        _, lengths, piece_counts = split_spans(
            sizes_to_offsets(doc_tokens)[:-1], doc_tokens, sequence_length
        )
        doc_indices = segment_ids(piece_counts)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": concat_ranges(0, piece_counts) * sequence_length,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": binary_array(ids, lengths * ID_DTYPE.itemsize).cast(pa.binary()),
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                tokenize_batch, split_batch_by_bytes(batch, "text", _MAX_BATCH_BYTES)
            )

    return docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    ).mapInArrow(
        tokenize_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def _with_rank(pieces: DataFrame, max_pieces_per_length: int) -> DataFrame:
    """Add a zero-based rank within each length, computed in blocks as lengths may be skewed."""
    n_blocks = max(-(-max_pieces_per_length // block_size(pieces)), _MIN_RANK_BLOCKS)
    keyed_pieces = pieces.select(
        struct("*").alias("piece"),
        "length",
        "doc_id",
        "start",
        pmod(xxhash64("doc_id", "start"), lit(n_blocks)).alias(BLOCK),
    )
    return with_prefix_aggregates(
        keyed_pieces,
        Ordering(["length"], "doc_id"),
        ties=["start"],
        rank=PrefixAggregate.count(),
    )


def place_pieces(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    Requires the columns ``doc_id``, ``start`` and ``length``. Pieces of equal length are ranked by
    a hash of the first two, so each sequence mixes documents from across the corpus and the result
    is independent of partitioning. Duplicate rows are placed separately. Existing ``sequence_id``
    and ``offset`` columns are overwritten; others pass through. Empty input returns no rows.

    Raises:
        ValueError: If a length is null, or not between one and ``sequence_length``.
    """
    spark = pieces.sparkSession
    with ScratchDir(spark, "packing") as scratch:
        pieces = scratch.store(pieces)
        histogram = dict(pieces.groupBy(zeroifnull("length")).count().collect())
        placements = np.array(plan_packs(histogram, sequence_length), np.int64).reshape(
            -1, 5
        )
        plan = spark.createDataFrame(
            pa.table(list(placements.T), names=Placement._fields)
        )
        if len(placements) <= BROADCAST_ROW_LIMIT:
            plan = broadcast(plan)

        relative_rank = col("rank") - col("first_rank")
        placed_piece = col("piece").withField(
            "sequence_id", col("first_sequence") + relative_rank
        )
        return scratch.keep(
            _with_rank(pieces, max(histogram.values(), default=0))
            .join(plan, "length")
            .filter(relative_rank.between(0, col("copies") - 1))
            .select(placed_piece.withField("offset", col("offset")).alias("piece"))
            .select("piece.*")
        )


def assemble_sequences(
    placed_pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate placed pieces into sequences.

    Each group has at most ``sequence_length`` rows and tokens. A sequence is padded to
    ``sequence_length`` unless its token count is a power of two.

    Returns:
        ``sequence_id``, ``n_tokens`` (excluding padding), the packed ``ids``, and the ``doc_ids``
        and ``lengths`` of its pieces in order, which can be used to build an attention mask.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    packed_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padding = lit(pad_id.to_bytes(ID_DTYPE.itemsize, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            packed_ids, (padded_length * ID_DTYPE.itemsize).cast("int"), padding
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
