"""Near-duplicate detection using SetSketch LSH banding and exact Jaccard verification.

Exact duplicates are collapsed first. Sketches that match on enough bands and have a high enough
estimated similarity form candidate clusters, and only the texts in those clusters are compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from linewise.llm.arrays import (
    GOLDEN_GAMMA,
    slice_by_budget,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from linewise.llm.batches import (
    MAX_BATCH_BYTES,
    binary_to_matrix,
    byte_lengths,
    split_batch_by_bytes,
    matrix_to_binary,
    text_or_empty,
)
from linewise.llm.buckets import (
    BlockingScheme,
    build_candidate_groups,
    count_unshared_keys,
)
from linewise.llm.linking import PairPredicate, TileSize, find_linked_components
from linewise.llm.scratch import ScratchDir
from linewise.llm.set_sketch import estimate_similarity, sketch_sets
from linewise.llm.words import NON_WHITESPACE_TABLE, Words

_REGISTERS_PER_BAND = 4
_SKETCH_BATCH_BYTES = 1 << 19
_SKETCH_SCHEMA = "id bigint, digest binary, n_shingles bigint, signature binary"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about one in a million at the threshold, and
    below one in a billion at 0.8. A lower threshold needs more bands or fewer matching bands.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity of the shingle sets for two documents to be linked.
        bands: Number of LSH bands, each of four registers.
        matching_bands: Number of matching bands that guarantees a pair becomes a candidate.
        deviations: Number of standard errors by which the estimate may fall below the threshold.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    bands: int = 64
    matching_bands: int = 5
    deviations: float = 5.5

    @property
    def registers(self) -> int:
        """Number of registers per sketch."""
        return self.bands * _REGISTERS_PER_BAND

    def _shingles(
        self, words: np.ndarray, word_counts: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return the shingles as one column per word position, and the shingle count per text.

        A non-empty text shorter than the shingle width produces one zero-padded shingle.
        """
        width = self.shingle_words
        padded = np.zeros(len(words) + width * len(word_counts), words.dtype)
        text_starts = sizes_to_offsets(word_counts + width)[:-1]
        padded[concat_ranges(text_starts, word_counts)] = words
        sizes = np.maximum(word_counts - width + 1, word_counts > 0)
        shingle_starts = concat_ranges(text_starts, sizes)
        return [padded[position:][shingle_starts] for position in range(width)], sizes

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and their count per text."""
        words = Words(texts, NON_WHITESPACE_TABLE)
        (hashes, *columns), sizes = self._shingles(words.hashes(), words.counts)
        for column in columns:
            hashes = hashes * GOLDEN_GAMMA + column
        hashes = mix64(hashes)
        offsets = sizes_to_offsets(sizes)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_distinct = run_start_mask(hashes)
        is_distinct[offsets[:-1][sizes > 0]] = True
        return hashes[is_distinct], segment_sums(is_distinct, sizes)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with ``n_shingles`` and ``signature``."""
        for batch in batches:
            row_bytes = byte_lengths(batch["text"]) + 8 * self.registers
            for row_slice in slice_by_budget(row_bytes, _SKETCH_BATCH_BYTES):
                hashes, sizes = self._hashed_sets(batch["text"][row_slice])
                sketches = matrix_to_binary(sketch_sets(hashes, sizes, self.registers))
                keys = batch[row_slice].drop_columns("text")
                keys_with_sizes = keys.append_column("n_shingles", pa.array(sizes))
                yield keys_with_sizes.append_column("signature", sketches)

    def entries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the shingle hashes of the texts and the ``node`` each hash belongs to."""
        for batch in batches:
            for sub_batch in split_batch_by_bytes(batch, "text", MAX_BATCH_BYTES):
                hashes, sizes = self._hashed_sets(sub_batch["text"])
                yield hashes, np.repeat(sub_batch["node"], sizes)

    def by_estimate(
        self, members: pa.RecordBatch, _tile_ids: np.ndarray
    ) -> PairPredicate:
        """Build a predicate that checks estimated similarity, allowing for estimation error."""
        sketches = binary_to_matrix(members["signature"], np.uint16)
        sizes = np.asarray(members["n_shingles"])
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.registers)
        min_estimate = self.threshold - self.deviations * std_error - 1 / self.registers

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pairs = sketches[left], sketches[right], sizes[left], sizes[right]
            return estimate_similarity(*pairs) >= min_estimate

        return is_candidate

    def _exact_sets(
        self, texts: pa.Array, tile_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode shingles per tile; return distinct (text index, shingle id) pairs."""
        words = Words(texts, NON_WHITESPACE_TABLE)
        word_ids = np.asarray(pc.dictionary_encode(words.spellings()).indices) + 1
        columns, sizes = self._shingles(word_ids, words.counts)
        rows = np.column_stack([np.repeat(tile_ids.astype(np.int32), sizes), *columns])
        shingle_ids = np.asarray(pc.dictionary_encode(matrix_to_binary(rows)).indices)
        entries = np.sort(segment_ids(sizes) << 32 | shingle_ids)
        entries = entries[run_start_mask(entries)]
        return entries >> 32, entries & 0xFFFFFFFF

    def by_full_sets(
        self, members: pa.RecordBatch, tile_ids: np.ndarray
    ) -> PairPredicate:
        """Build a predicate that checks exact Jaccard similarity against the threshold."""
        text_ids, shingles = self._exact_sets(members["text"], tile_ids)
        sizes = np.bincount(text_ids, minlength=len(members))
        frequencies = np.bincount(shingles)
        # A shingle unique to one member of the tile cannot be in any intersection.
        is_shared = frequencies[shingles] > 1
        shingles, n_shared = shingles[is_shared], segment_sums(is_shared, sizes)
        starts = sizes_to_offsets(n_shared)
        in_probe = np.zeros(len(frequencies), bool)

        def meets_threshold(
            overlap: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            union = sizes[left] + sizes[right] - overlap
            return (
                overlap * self.threshold.denominator >= union * self.threshold.numerator
            )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = meets_threshold(
                np.minimum(n_shared[left], n_shared[right]), left, right
            )
            left, right = left[is_match], right[is_match]
            probes = left[run_start_mask(left)]
            probe_shingles = shingles[concat_ranges(starts[probes], n_shared[probes])]
            in_probe[probe_shingles] = True
            overlap = segment_sums(
                in_probe[shingles[concat_ranges(starts[right], n_shared[right])]],
                n_shared[right],
            )
            in_probe[probe_shingles] = False
            is_match[is_match] = meets_threshold(overlap, left, right)
            return is_match

        return is_similar


def _prune_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Prune candidates that are grouped together only because they share a common passage.

    A shingle unique to one member adds to every union and to no intersection. At threshold t, a
    member whose fraction of such shingles exceeds 1 - t cannot match any other and is dropped. Two
    members that each exceed (1 - t) / (1 + t) cannot match each other and are flagged ``aloof``.
    """
    nodes = scratch.store(
        candidates.groupBy("node").agg(F.max("n_shingles").alias("size"))
    )
    candidate_texts = texts.select("node", "text").join(
        nodes.hint("shuffle_hash"), "node", "semi"
    )
    unshared_counts = count_unshared_keys(
        candidate_texts, config.entries, nodes.agg(F.sum("size")).first()[0]
    )

    def unshared_exceeds(ratio: Fraction) -> Column:
        return (
            zeroifnull("n_unshared") * ratio.denominator > col("size") * ratio.numerator
        )

    return (
        candidates.join(nodes.join(unshared_counts, "node", "left"), "node")
        .filter(~unshared_exceeds(1 - config.threshold))
        .withColumn(
            "aloof", unshared_exceeds((1 - config.threshold) / (1 + config.threshold))
        )
    )


def _find_component_roots(
    distinct_sketches: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
    tile: TileSize,
    scratch: ScratchDir,
) -> DataFrame:
    """Map each linked distinct text to the smallest node in its connected component."""
    banding = BlockingScheme(
        config.bands, 2 * _REGISTERS_PER_BAND, config.matching_bands
    )
    clusters = find_linked_components(
        build_candidate_groups(distinct_sketches.drop("digest"), banding, scratch),
        config.by_estimate,
        length("signature"),
        scratch,
        tile,
        sift=lambda candidates: _prune_candidates(candidates, texts, config, scratch),
    )
    cluster_members = clusters.toDF("node", "group").join(
        distinct_sketches.select("node", "n_shingles"), "node"
    )
    return find_linked_components(
        texts.join(cluster_members.hint("shuffle_hash"), "node"),
        config.by_full_sets,
        octet_length("text"),
        scratch,
        tile,
        sift=lambda candidates: _prune_candidates(
            candidates, candidates, config, scratch
        ),
    )


def near_duplicate_components(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their word shingles.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text
    shorter than the shingle width has one shingle. A row whose text is null or has no words has no
    shingles and no links; a row with a null id has no links, gets a null component, and is kept.
    Duplicate input rows each produce an output row. Each id should identify one text; if it has
    several, all are returned but links may be missed. Other columns are ignored, and empty input
    returns no rows.

    Returns:
        The id column, ``n_shingles``, ``component_id`` (the smallest id in the component), and
        ``kept``, which is true for the document with that id.
    """
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    with ScratchDir(docs.sparkSession, "near-dedup") as scratch:
        hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
        sketches = scratch.store(hashed_texts.mapInArrow(config.sketch, _SKETCH_SCHEMA))
        distinct_sketches = scratch.store(
            sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("id").alias("node"))
        )
        roots = _find_component_roots(
            distinct_sketches,
            texts.withColumnRenamed("id", "node"),
            config,
            tile,
            scratch,
        )
        digest_roots = distinct_sketches.join(roots, "node", "left").select(
            "digest", coalesce("root", "node").alias("root")
        )
        component_id = when(col("id").isNotNull(), coalesce("root", "id"))
        return scratch.keep(
            sketches.join(digest_roots, "digest", "left").select(
                col("id").alias(id_column),
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated. See ``near_duplicate_components`` for details.
    """
    components = near_duplicate_components(
        docs, config, id_column=id_column, text_column=text_column
    )
    duplicate_ids = (
        components.filter(~col("kept"))
        .select(col(id_column).alias("surplus"))
        .distinct()
    )
    text_hash = xxhash64(text_column)
    # Key rows with a null id by their text hash to avoid skewing them into one task.
    keyed_docs = docs.select(
        struct("*").alias("row"),
        coalesce(col(id_column).cast("bigint"), text_hash).alias("key"),
        text_hash.alias("content"),
    )
    is_duplicate = (col("key") == col("surplus")) & col("row")[id_column].isNotNull()
    dedup_window = Window.partitionBy("key", "content").orderBy("content")
    return (
        keyed_docs.join(duplicate_ids.hint("shuffle_hash"), is_duplicate, "anti")
        .withColumn("copy", row_number().over(dedup_window))
        .filter(col("copy") == 1)
        .select("row.*")
    )
