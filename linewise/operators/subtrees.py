"""Find duplicate subtrees: nodes with the same labelled leaves at the same relative paths.

A node's *fingerprint* is the sum over its leaves of ``hash(label) * hash(relative path)``, modulo
a large prime. Label hashes can therefore be pre-aggregated per path, and only that sum is
propagated to the ancestors.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    lit,
    pmod,
    replace,
    sort_array,
    struct,
    xxhash64,
)

from linewise.functions.numbers import WIDE_DECIMAL
from linewise.functions.paths import hash_path_prefixes
from linewise.operators.folds import scan_in_chunks
from linewise.operators.joins import hash_salt, salted_join
from linewise.session import checkpoint

# The largest prime below 2^64. Two independent sums form a 128-bit fingerprint.
_PRIME = 2**64 - 59
_LANES = ("lo", "hi")


def _ancestor_memberships(
    paths: list[list[str]],
) -> dict[tuple[bytes, bytes], tuple[bytes, int]]:
    """Map each (node hash, relative path hash) to (encoded path, end offset of the node's name)."""
    memberships = {}
    for components in paths:
        (encoded_path, prefixes), suffix_hasher = hash_path_prefixes(
            components
        ), hashlib.blake2b(digest_size=16)
        for name, (node_hash, end) in zip(
            reversed(components), reversed(prefixes), strict=True
        ):
            memberships[node_hash, suffix_hasher.digest()] = encoded_path, end
            suffix_hasher.update(name.encode() + b"\xff")
    return memberships


def _aggregate_to_ancestors(folders: Iterable[tuple]) -> Iterator[tuple]:
    """Sum the folders' fingerprint contributions per ancestor, decoding each node's path once."""
    low_sums = Counter()
    high_sums = Counter()
    node_paths = {}
    for *key, paths, low, high in folders:
        low, high = int(low), int(high)
        for (node_hash, suffix_hash), path_ref in _ancestor_memberships(paths).items():
            node_key = (*key, node_hash)
            low_sums[node_key] += low * int.from_bytes(suffix_hash[:8])
            high_sums[node_key] += high * int.from_bytes(suffix_hash[8:])
            node_paths[node_key] = path_ref
    for node_key, (encoded_path, end) in node_paths.items():
        yield *node_key[:-1], encoded_path[:end].decode(), low_sums[
            node_key
        ] % _PRIME, high_sums[node_key] % _PRIME


def _fingerprints(
    leaves_df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    # Names may contain slashes, so different paths can add the same (relative path, label) pair to
    # a node. Such paths are equal without slashes, so grouping on that deduplicates the pairs.
    stripped_path_hash = xxhash64(replace(array_join("path", ""), lit("/")))
    folders_df = (
        leaves_df.groupBy(*keys, stripped_path_hash, label_col)
        .agg(sort_array(collect_set("path")).alias("paths"))
        .groupBy(*keys, "paths")
        .agg(
            *[
                F.sum(xxhash64(lit(lane), label_col).cast(WIDE_DECIMAL)).alias(lane)
                for lane in _LANES
            ]
        )
    )
    lane_schema = ", ".join(f"{lane} {WIDE_DECIMAL}" for lane in _LANES)
    lane_sums = [
        pmod(F.sum(lane), lit(str(_PRIME)).cast(WIDE_DECIMAL)) for lane in _LANES
    ]
    return (
        scan_in_chunks(
            folders_df,
            keys,
            "paths",
            _aggregate_to_ancestors,
            f"node string, {lane_schema}",
        )
        .groupBy(*keys, "node")
        .agg(array(*lane_sums).alias("fingerprint"))
    )


def duplicate_subtrees(
    leaves_df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Find nodes with identical contents, within or across keys.

    Returns each such ``node`` with ``n_copies`` and ``original``, the keys and node of the first
    copy. Contents are matched by fingerprint to avoid pairwise comparison.
    """
    nodes_df = checkpoint(_fingerprints(leaves_df, keys, label_col))
    duplicates_df = (
        nodes_df.groupBy("fingerprint")
        .agg(
            count("*").alias("n_copies"), F.min(struct(*keys, "node")).alias("original")
        )
        .filter(col("n_copies") > 1)
    )
    return salted_join(
        nodes_df, duplicates_df, ["fingerprint"], hash_salt(*keys, "node")
    ).drop("fingerprint")
