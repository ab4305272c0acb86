"""Sharded aggregation and lookup of corpus-wide counts that are too large to broadcast.

Each corpus chunk pre-aggregates its keys and sends one packet to every shard. A shard sums the
counts per key and replies in each packet's key order, so replies can omit the keys. A hot key
costs one entry per chunk, and no task holds more than one chunk or shard.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linewise.llm.arrays import sizes_to_offsets, run_lengths

PACKETS_SCHEMA = "chunk bigint, shard bigint, payload binary"

#: Maps a shard id and its totals (one column per key) to the reply rows and a per-shard statistic.
ShardHandler = Callable[[int, np.ndarray], tuple[Sequence[np.ndarray], int]]

_HEADER_DTYPE = np.dtype([("count", "<u4"), ("width", "<u1"), ("size", "<u4")])


def compress_columns(*columns: np.ndarray) -> bytes:
    """Split columns of 64-bit integers into byte planes and compress them with zstd."""
    parts = []
    for column in columns:
        column = np.ascontiguousarray(column).view(np.uint64)
        width = -(-int(column.max(initial=0)).bit_length() // 8)
        planes = column.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
        body = pa.compress(planes, "zstd", asbytes=True)
        parts += (
            np.array((len(column), width, len(body)), _HEADER_DTYPE).tobytes(),
            body,
        )
    return b"".join(parts)


def decompress_columns(payload: bytes) -> list[np.ndarray]:
    """Decode the output of ``compress_columns`` into signed 64-bit columns."""
    columns, remaining = [], memoryview(payload)
    while remaining:
        count, width, size = np.frombuffer(remaining, _HEADER_DTYPE, 1).item()
        body = remaining[_HEADER_DTYPE.itemsize :][:size]
        remaining = remaining[_HEADER_DTYPE.itemsize + size :]
        planes = np.frombuffer(pa.decompress(body, count * width, "zstd"), np.uint8)
        column = np.zeros((count, 8), np.uint8)
        for byte_index, plane in enumerate(planes.reshape(width, count)):
            column[:, byte_index] = plane
        columns.append(column.view(np.int64).ravel())
    return columns


def build_packets(
    chunk_id: int, shard_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one packet per shard from a chunk's delta-encoded keys and their counts.

    Args:
        chunk_id: The id of the chunk.
        shard_ids: The shard of each key.
        keys: The chunk's distinct keys, sorted by shard and then by value.
        counts: One row per count type and one column per key.
    """
    offsets = sizes_to_offsets(run_lengths(shard_ids))
    payloads = [
        compress_columns(np.diff(keys[start:end], prepend=0), *counts[:, start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.table(
        {
            "chunk": [chunk_id] * len(payloads),
            "shard": shard_ids[offsets[:-1]],
            "payload": payloads,
        }
    )


def reply_to_packets(packets: DataFrame, handler: ShardHandler) -> DataFrame:
    """Sum counts per shard; return one reply per packet, with the shard's ``reported`` statistic."""

    def process_shard(shard_packets: pa.Table) -> pa.Table:
        decoded = [
            decompress_columns(payload)
            for payload in shard_packets["payload"].to_pylist()
        ]
        keys = np.concatenate([np.cumsum(deltas) for deltas, *_ in decoded])
        _, key_indices = np.unique(keys, return_inverse=True)
        counts = np.hstack([columns[1:] for columns in decoded])
        totals = np.array([np.bincount(key_indices, row) for row in counts], np.int64)
        rows, shard_stat = handler(shard_packets["shard"][0].as_py(), totals)
        indices_by_packet = np.split(
            key_indices,
            np.cumsum([len(deltas) for deltas, *_ in decoded[:-1]], dtype=int),
        )
        payloads = pa.array(
            [
                compress_columns(*(row[indices] for row in rows))
                for indices in indices_by_packet
            ]
        )
        replies = shard_packets.select(["chunk", "shard"]).append_column(
            "payload", payloads
        )
        return replies.append_column(
            "reported", pa.array([shard_stat] * len(indices_by_packet))
        )

    return packets.groupBy("shard").applyInArrow(
        process_shard, f"{PACKETS_SCHEMA}, reported bigint"
    )


def decode_replies(replies: pa.Table) -> np.ndarray:
    """Decode one chunk's replies into one column per key, in the order given to ``build_packets``."""
    payloads = replies.sort_by("shard")["payload"].to_pylist()
    return np.hstack([decompress_columns(payload) for payload in payloads])
