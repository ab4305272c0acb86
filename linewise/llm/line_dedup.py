"""Fuzzy line deduplication using SimHash blocking, edit similarity and connected components.

Candidates are generated from fingerprints, and text is joined back only for lines with a candidate
match. Long lines get one fingerprint per segment, any of which can produce a candidate. One line is
kept per connected component.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from linewise.llm.arrays import (
    slice_by_budget,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from linewise.llm.batches import (
    MAX_BATCH_BYTES,
    byte_lengths,
    list_array,
    split_batch_by_bytes,
    matrix_to_binary,
    text_or_empty,
)
from linewise.llm.buckets import BlockingScheme, build_candidate_groups
from linewise.llm.linking import PairPredicate, TileSize, find_linked_components
from linewise.llm.scratch import ScratchDir
from linewise.llm.simhash import (
    QUORUM,
    bigram_counts,
    is_within_edit_distance,
    edit_distance_lower_bound,
    compute_segment_simhashes,
    compute_simhashes,
)
from linewise.llm.words import ALPHANUMERIC_TABLE, HAS_WORD_PATTERN, Words

_FINGERPRINT_BATCH_BYTES = 1 << 19
_LINE_KEY_COLUMNS = ("id", "content", "line")
_LINES_SCHEMA = "id bigint, content bigint, line int, digest binary, signature binary, segments array<binary>"

# Editing a few percent of a long line's words changes every block of its fingerprint, but leaves
# most segments intact. Segments also distinguish very long lines that only share a vocabulary.
# Lines between the two thresholds get both fingerprint types, so lines of similar length always
# have a type in common.
_SEGMENT_THRESHOLD_BYTES = 2048
_MAX_WHOLE_LINE_BYTES = 10 * _SEGMENT_THRESHOLD_BYTES


def _normalise_lines(lines: pa.Array) -> Words:
    return Words(pc.utf8_lower(lines), ALPHANUMERIC_TABLE)


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Criteria for treating two normalised lines as near-duplicates.

    The fingerprints must match exactly on at least one block. By the pigeonhole principle, this
    holds whenever their Hamming distance is less than ``blocks``. Each word contributes to only
    half of the blocks, so changing a word also leaves some blocks intact, except in short lines.
    Smaller blocks improve recall, but unrelated lines collide on a b-bit block with probability
    1 / 2^b, so the corpus should not have many more than 2^b lines. The defaults suit billions of
    lines, with a single-typo recall of 75% for lines of 8 to 14 words and 99% for longer ones. For
    a few million lines, use 24 blocks of 3 bytes.

    For long lines, a fingerprint match between any pair of their segments is sufficient. Edit
    similarity is always computed on the whole lines.

    Attributes:
        blocks: Number of blocks per fingerprint. The total size must be a multiple of 8 bytes.
        block_bytes: Block size in bytes, from 1 to 8.
        max_differing: Maximum Hamming distance between fingerprints, as a fraction of their bits.
        min_similarity: Minimum value of 1 - edit distance / characters in the longer line.
        quorum: Minimum weight (about two per word) that must contribute to a block; below it, all
            words contribute. Lines that share a phrase of twice this weight but differ in a few
            other words often become false-positive candidates. Increase it for corpora with many
            such templated lines.
    """

    blocks: int = 16
    block_bytes: int = 4
    max_differing: float = 0.2
    min_similarity: Fraction = Fraction(4, 5)
    quorum: int = QUORUM

    def __post_init__(self) -> None:
        if self.blocks < 1 or not 1 <= self.block_bytes <= 8 or self.bits % 64:
            raise ValueError(
                "blocks must have 1 to 8 bytes each, and a multiple of 8 in all"
            )

    @property
    def bits(self) -> int:
        """The fingerprint length in bits."""
        return 8 * self.blocks * self.block_bytes

    @property
    def pigeonholes(self) -> BlockingScheme:
        """The scheme used to split a fingerprint into blocks."""
        return BlockingScheme(self.blocks, self.block_bytes)

    def _fingerprint_segments(self, lines: pa.Array, is_long: np.ndarray) -> pa.Array:
        """Return each line's segment fingerprints, inverted to avoid matching short whole lines."""
        counts = np.zeros(len(lines), np.int64)
        words = _normalise_lines(lines.filter(is_long))
        simhashes, counts[is_long] = compute_segment_simhashes(
            words, self.bits, self.quorum
        )
        return list_array(matrix_to_binary(~simhashes), counts)

    def _fingerprint_lines(
        self, line_keys: pa.RecordBatch, lines: pa.Array
    ) -> pa.RecordBatch:
        words = _normalise_lines(lines)
        normalised = words.joined()
        sizes = byte_lengths(normalised)
        digests = [
            hashlib.sha256(line).digest()[:16] for line in normalised.to_pylist()
        ]
        signatures = matrix_to_binary(compute_simhashes(words, self.bits, self.quorum))
        segments = self._fingerprint_segments(lines, sizes > _SEGMENT_THRESHOLD_BYTES)
        return (
            line_keys.append_column("digest", pa.array(digests, pa.binary()))
            .append_column(
                "signature",
                pc.if_else(sizes <= _MAX_WHOLE_LINE_BYTES, signatures, None),
            )
            .append_column("segments", segments)
            .filter(words.counts > 0)
        )

    def fingerprint(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode each ``text`` into rows of ``line``, ``digest``, ``signature``, ``segments``."""
        for batch in batches:
            for docs in split_batch_by_bytes(batch, "text", MAX_BATCH_BYTES):
                doc_lines = pc.split_pattern(docs["text"], "\n")
                lines = doc_lines.flatten()
                counts = np.asarray(doc_lines.value_lengths())
                line_keys = docs.drop_columns("text").take(segment_ids(counts))
                line_keys = line_keys.append_column(
                    "line", pa.array(concat_ranges(0, counts), pa.int32())
                )
                for rows in slice_by_budget(
                    byte_lengths(lines) + self.bits, _FINGERPRINT_BATCH_BYTES
                ):
                    yield self._fingerprint_lines(line_keys[rows], lines[rows])

    def _are_close(
        self, left_blocks: np.ndarray, right_blocks: np.ndarray
    ) -> np.ndarray:
        block_distances = np.bitwise_count(left_blocks ^ right_blocks)
        within_threshold = block_distances.sum(axis=1) <= self.max_differing * self.bits
        return within_threshold & ~block_distances.all(axis=1)

    def by_fingerprint(
        self, members: pa.RecordBatch, _tile_ids: np.ndarray
    ) -> PairPredicate:
        """Build a predicate for fingerprints that share a block and are within the Hamming limit."""
        signatures = members["signature"]
        has_signature = np.asarray(signatures.is_valid())
        blocks = self.pigeonholes.blocks(signatures.fill_null(bytes(self.bits // 8)))

        def fingerprints_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (
                self._are_close(blocks[left], blocks[right])
                & has_signature[left]
                & has_signature[right]
            )

        return fingerprints_match

    def _by_segments(
        self, members: pa.RecordBatch, tile_ids: np.ndarray
    ) -> PairPredicate:
        """Build a predicate for lines with at least one pair of matching segment fingerprints."""
        n_segments = np.asarray(members["segments"].value_lengths(), np.int64)
        line_ids = segment_ids(n_segments)
        offsets = sizes_to_offsets(n_segments)
        blocks = self.pigeonholes.blocks(members["segments"].flatten())
        keys = (
            blocks
            + mix64(tile_ids[line_ids, None] * self.blocks + np.arange(self.blocks))
        ).ravel()
        _, buckets, bucket_sizes = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        segments_by_bucket = np.argsort(buckets) // self.blocks
        bucket_starts = sizes_to_offsets(bucket_sizes)

        def segments_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            probes = left[run_start_mask(left)]
            is_unmatched = np.zeros(len(members), bool)
            is_unmatched[right] = True
            entries = concat_ranges(
                offsets[probes] * self.blocks, n_segments[probes] * self.blocks
            )
            entries = entries[bucket_sizes[buckets[entries]] > 1]
            for chunk in slice_by_budget(
                bucket_sizes[buckets[entries]], MAX_BATCH_BYTES // (8 * self.blocks)
            ):
                probe_buckets = buckets[entries[chunk]]
                left_seg = np.repeat(
                    entries[chunk] // self.blocks, bucket_sizes[probe_buckets]
                )
                right_seg = segments_by_bucket[
                    concat_ranges(
                        bucket_starts[probe_buckets], bucket_sizes[probe_buckets]
                    )
                ]
                pairs = (left_seg * len(blocks) + right_seg)[
                    is_unmatched[line_ids[right_seg]]
                ]
                pairs.sort()
                left_seg, right_seg = np.divmod(
                    pairs[run_start_mask(pairs)], len(blocks)
                )
                is_match = self._are_close(blocks[left_seg], blocks[right_seg])
                is_unmatched[
                    line_ids[
                        right_seg[
                            is_match
                            & (
                                tile_ids[line_ids[left_seg]]
                                == tile_ids[line_ids[right_seg]]
                            )
                        ]
                    ]
                ] = False
            return ~is_unmatched[right]

        return segments_match

    def by_edits(self, members: pa.RecordBatch, tile_ids: np.ndarray) -> PairPredicate:
        """Build the full predicate, which requires both a fingerprint match and edit similarity."""
        fingerprints_match = self.by_fingerprint(members, tile_ids)
        segments_match = self._by_segments(members, tile_ids)
        is_long = np.asarray(members["segments"].value_lengths()) > 0
        lines = [
            line[:-1].decode()
            for line in _normalise_lines(members["text"]).joined().to_pylist()
        ]
        lengths = np.array([len(line) for line in lines])
        bigrams = bigram_counts([lines[i] for i in np.flatnonzero(is_long)])
        bigram_rows = np.cumsum(is_long) - 1
        max_edit_ratio = 1 - self.min_similarity

        def lines_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            max_lengths = np.maximum(lengths[left], lengths[right])
            max_edits = (
                max_lengths * max_edit_ratio.numerator // max_edit_ratio.denominator
            )
            length_ok = np.abs(lengths[left] - lengths[right]) <= max_edits
            is_match = fingerprints_match(left, right) & length_ok
            if (
                needs_segment_check := length_ok
                & ~is_match
                & is_long[left]
                & is_long[right]
            ).any():
                candidates = np.flatnonzero(needs_segment_check)[
                    segments_match(
                        left[needs_segment_check], right[needs_segment_check]
                    )
                ]
                counts = (
                    bigrams[bigram_rows[left[candidates]]],
                    bigrams[bigram_rows[right[candidates]]],
                )
                is_match[candidates] = (
                    edit_distance_lower_bound(*counts) <= max_edits[candidates]
                )
            pairs = np.column_stack([left, right, max_edits])[is_match].tolist()
            is_match[is_match] = [
                is_within_edit_distance(lines[a], lines[b], limit)
                for a, b, limit in pairs
            ]
            return is_match

        return lines_match


def _join_documents(keyed_docs: DataFrame, metadata: DataFrame, how: str) -> DataFrame:
    """Join one narrow metadata row to each document, using a hash join to avoid sorting text."""
    metadata = metadata.withColumnsRenamed({"id": "note_id", "content": "note_content"})
    condition = col("id").eqNullSafe(col("note_id")) & (
        col("content") == col("note_content")
    )
    return keyed_docs.join(metadata.hint("shuffle_hash"), condition, how).drop(
        "note_id", "note_content"
    )


def _with_line_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the text of each member's first occurrence, splitting each document only once."""
    member = struct("group", "node", "signature", "segments", "first.line")
    members_by_doc = members.groupBy("first.id", "first.content").agg(
        collect_list(member).alias("wanted")
    )
    doc_lines = _join_documents(texts, members_by_doc, "inner").select(
        "wanted", explode(array(split("text", "\n"))).alias("lines")
    )
    with_text = transform(
        "wanted", lambda x: x.withField("text", get("lines", x["line"]))
    )
    return (
        doc_lines.select(inline(with_text))
        .withColumn("text", text_or_empty("text"))
        .drop("line")
    )


def _group_fingerprints_by_block(
    distinct_lines: DataFrame, config: LineSimilarityConfig, scratch: ScratchDir
) -> DataFrame:
    """Group fingerprints that share a block, labelling each with its line's ``node``."""
    whole_lines = distinct_lines.select("node", "signature").dropna()
    segments = distinct_lines.select(
        col("node").alias("owner"),
        explode(array_distinct("segments")).alias("signature"),
    )
    segments = scratch.store(
        segments.withColumn("node", -1 - monotonically_increasing_id())
    )
    fingerprints = whole_lines.unionByName(segments, allowMissingColumns=True)
    return build_candidate_groups(fingerprints, config.pigeonholes, scratch).select(
        "group",
        coalesce("owner", "node").alias("node"),
        "signature",
        col("owner").isNull().alias("is_whole"),
    )


def _find_duplicate_lines(
    texts: DataFrame, config: LineSimilarityConfig, tile: TileSize, scratch: ScratchDir
) -> DataFrame:
    """Return the keys of all duplicate lines, excluding the first occurrence in each group."""
    clean_texts = texts.withColumn("text", text_or_empty("text"))
    lines = scratch.store(clean_texts.mapInArrow(config.fingerprint, _LINES_SCHEMA))
    distinct_lines = scratch.store(
        lines.groupBy("digest")
        .agg(
            F.min(struct(*_LINE_KEY_COLUMNS)).alias("first"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
            first("segments").alias("segments"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    repeated_lines = distinct_lines.filter(col("copies") > 1).select("digest", "first")
    exact_duplicates = lines.join(repeated_lines, "digest").filter(
        struct(*_LINE_KEY_COLUMNS) != col("first")
    )

    candidates = scratch.store(
        _group_fingerprints_by_block(distinct_lines, config, scratch)
    )

    def split_skewed_clusters(skewed_members: DataFrame) -> DataFrame:
        # Fingerprint matches can chain into one huge cluster, so split it back into its buckets.
        # Also keep its long lines in one group, since bucketing would copy their text per segment.
        buckets = candidates.filter("is_whole").select("group", "node")
        long_lines = skewed_members.filter(size("segments") > 0)
        return (
            skewed_members.drop("group").join(buckets, "node").unionByName(long_lines)
        )

    clusters = find_linked_components(
        candidates.drop("is_whole"),
        config.by_fingerprint,
        length("signature"),
        scratch,
        tile,
    )
    members = distinct_lines.join(
        clusters.toDF("node", "group").hint("shuffle_hash"), "node"
    )
    members = scratch.store(
        members.select("node", "group", "first", "signature", "segments")
    )
    roots = find_linked_components(
        _with_line_texts(members, texts),
        config.by_edits,
        octet_length("text"),
        scratch,
        tile,
        split_skewed_clusters,
    )

    matched_lines = scratch.store(members.join(roots, "node").select("root", "first"))
    canonical_lines = scratch.store(
        matched_lines.groupBy("root").agg(F.min("first").alias("earliest"))
    )
    near_duplicates = matched_lines.join(canonical_lines, "root").filter(
        col("first") != col("earliest")
    )
    return exact_duplicates.select(*_LINE_KEY_COLUMNS).unionByName(
        near_duplicates.select("first.*")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given line numbers from the text, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def dedup_lines(
    docs: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    removed_column: str | None = "n_removed",
    drop_emptied: bool = False,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Remove exact and near-duplicate lines across and within documents.

    Text is split on line feeds. Lines are lowercased, runs of ASCII whitespace and punctuation are
    collapsed to one space, and the results are compared in full regardless of length. Lines without
    words are always kept. In each duplicate group, the occurrence with the lowest id and then line
    number is kept; null ids sort first, and a text hash breaks ties between different texts with
    the same id. Rows with the same id and text are treated as one document and get the same result.
    Null and empty texts pass through unchanged, as do all other columns, regardless of their names.
    Empty input returns no rows.

    Args:
        docs: The input documents.
        config: Criteria for treating lines as near-duplicates.
        id_column: Name of the integer document id column.
        text_column: Name of the text column to deduplicate.
        removed_column: Optional column to add or overwrite with the number of lines removed.
        drop_emptied: Whether to drop documents that lose all their words to deduplication.
        tile: How much data a task compares at once. Does not affect the result.
    """
    keyed_docs = docs.select(
        col(id_column).cast("bigint").alias("id"),
        xxhash64(text_column).alias("content"),
        struct("*").alias("row"),
    )
    text = col("row")[text_column]
    removed_lines = col("removed")
    with ScratchDir(docs.sparkSession, "line-dedup") as scratch:
        texts = keyed_docs.select("id", "content", text.alias("text"))
        duplicates_by_doc = _find_duplicate_lines(texts, config, tile, scratch).groupBy(
            "id", "content"
        )
        removals = scratch.keep(
            duplicates_by_doc.agg(collect_set("line").alias("removed"))
        )

    deduped_text = when(removed_lines.isNull(), text).otherwise(
        _remove_lines(text, removed_lines)
    )
    row = col("row").withField(f"`{text_column}`", deduped_text)
    if removed_column:
        removed_count = zeroifnull(array_size(removed_lines)).cast("bigint")
        row = row.withField(f"`{removed_column}`", removed_count)
    result = _join_documents(keyed_docs, removals, "left").select(
        "removed", explode(array(row)).alias("row")
    )
    if drop_emptied:
        result = result.filter(removed_lines.isNull() | text.rlike(HAS_WORD_PATTERN))
    return result.select("row.*")
