"""Locality-sensitive hashing (LSH) bucketing: find items with matching signature blocks.

Nearly every block value is unique, so values are shuffled as packed arrays, one per shard, and
only those that occur more than once are expanded into rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    collect_list,
    explode,
    greatest,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from linewise.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    concat_ranges,
    run_lengths,
    run_start_mask,
)
from linewise.llm.batches import binary_array, as_byte_buffer, rebatch
from linewise.llm.scratch import ScratchDir

#: Maps batches of items to arrays of 64-bit keys and their corresponding node ids.
EntryExtractor = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]

_KEYS_PER_SHARD = 500_000
_SHARED_KEY_FLAG = np.uint64(1)


@dataclass(frozen=True)
class BlockingScheme:
    """Splits a signature into ``count`` blocks of ``size`` bytes (max 8); ``agree`` must match."""

    count: int
    size: int
    agree: int = 1

    def blocks(self, signatures: pa.Array) -> np.ndarray:
        """Return each signature as a row of integers, one per block."""
        padded = np.zeros((len(signatures), self.count, 8), np.uint8)
        padded[..., : self.size] = as_byte_buffer(signatures).reshape(
            -1, self.count, self.size
        )
        return padded.view(np.uint64)[..., 0]

    def entries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a hash key for each signature block, along with the corresponding node ids."""
        block_salts = np.arange(self.count, dtype=np.uint64) * GOLDEN_GAMMA
        for batch in rebatch(batches, _KEYS_PER_SHARD // self.count):
            keys = mix64(self.blocks(batch["signature"]) + block_salts)
            yield keys.ravel(), np.repeat(batch["node"], self.count)


def _build_packets(
    keys: np.ndarray, nodes: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Partition ``(key, node)`` entries into one packet per shard. Keys must already be hashed.

    A shard needs only two entries to detect that a key is shared. Further entries from the same
    batch are flagged in the lowest bit and partitioned by node instead, to avoid hot-key skew.
    """
    keys = keys & ~_SHARED_KEY_FLAG
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    is_flagged = concat_ranges(0, run_lengths(keys)) >= 2
    shard_ids = (np.where(is_flagged, mix64(nodes), keys >> 1) % num_shards).view(
        np.int64
    )
    order = np.argsort(shard_ids)
    entries = np.column_stack(
        ((keys | is_flagged)[order], nodes[order].view(np.uint64))
    )
    shard_ids = shard_ids[order]
    packed = binary_array(entries, 16 * run_lengths(shard_ids)).cast(pa.binary())
    return pa.record_batch(
        {"shard": shard_ids[run_start_mask(shard_ids)], "entries": packed}
    )


def _group_by_shard(
    items: DataFrame, extractor: EntryExtractor, n_entries: int
) -> GroupedData:
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    num_shards = max(-(-n_entries // _KEYS_PER_SHARD), parallelism)

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_packets(keys, nodes, num_shards)
            for keys, nodes in extractor(batches)
        )

    return items.mapInArrow(partition_entries, "shard bigint, entries binary").groupBy(
        "shard"
    )


def _decode_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's keys, its nodes, and a mask of the entries whose key is shared."""
    keys, nodes = (
        as_byte_buffer(packets["entries"].combine_chunks())
        .view(np.int64)
        .reshape(-1, 2)
        .T
    )
    order = np.argsort(keys)
    keys = keys[order]
    counts = run_lengths(keys)
    is_shared = np.repeat(counts > 1, counts) | (
        keys.view(np.uint64) & _SHARED_KEY_FLAG > 0
    )
    return keys >> 1, nodes[order], is_shared


def _get_shared_entries(packets: pa.Table) -> pa.Table:
    keys, nodes, is_shared = _decode_packets(packets)
    return pa.table({"bucket": keys[is_shared], "node": nodes[is_shared]})


def _count_unshared_in_shard(packets: pa.Table) -> pa.Table:
    _, nodes, is_shared = _decode_packets(packets)
    return pa.table(
        list(np.unique(nodes[~is_shared], return_counts=True)), ["node", "n_unshared"]
    )


def count_unshared_keys(
    items: DataFrame, extractor: EntryExtractor, n_entries: int
) -> DataFrame:
    """Count each ``node``'s globally unique keys as ``n_unshared``, omitting nodes with none."""
    shards = _group_by_shard(items, extractor, n_entries)
    counts = shards.applyInArrow(
        _count_unshared_in_shard, "node bigint, n_unshared bigint"
    )
    return counts.groupBy("node").agg(F.sum("n_unshared").alias("n_unshared"))


def build_candidate_groups(
    items: DataFrame, blocking: BlockingScheme, scratch: ScratchDir
) -> DataFrame:
    """Group items so that any two with enough matching blocks share at least one group.

    Two items that share ``agree`` buckets also share one outside each item's ``agree - 1`` largest
    buckets. Skipping those loses no candidate pairs and prunes hot buckets caused by boilerplate.
    Buckets with identical members are merged into one group.

    Args:
        items: A materialized DataFrame with a BIGINT ``node`` and a binary ``signature``.
        blocking: How signatures are split into blocks.
        scratch: Scratch storage for the shared buckets.

    Returns:
        The columns of ``items`` plus ``group``, with one row per item and group.
    """
    signatures = items.select("node", "signature")
    shards = _group_by_shard(
        signatures, blocking.entries, items.count() * blocking.count
    )
    shared = scratch.store(
        shards.applyInArrow(_get_shared_entries, "bucket bigint, node bigint")
    )
    summary = struct(
        F.count("*").alias("size"), bit_xor(xxhash64("node")).alias("group")
    )
    # Materialize first: AQE can split a skewed join only if neither side ends in an aggregate.
    summaries = scratch.store(shared.groupBy("bucket").agg(summary.alias("summary")))
    n_to_keep = greatest(F.size("groups") - (blocking.agree - 1), lit(0))
    return (
        shared.join(summaries, "bucket")
        .groupBy("node")
        .agg(sort_array(collect_list("summary"))["group"].alias("groups"))
        .hint("shuffle_hash")
        .join(items, "node")
        .withColumn("group", explode(array_distinct(F.slice("groups", 1, n_to_keep))))
        .drop("groups")
    )
