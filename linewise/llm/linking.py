"""Connected components of matching pairs within groups, without materializing the pairs.

Each task processes *tiles*: bounded subsets of one group's members. It compares only members that
are not yet connected, and emits one edge per member. A group larger than one tile is *skewed*. The
caller can prefilter skewed groups with its own lossless filter. The rest is handled in two passes:

1. Each group is hash-partitioned into tiles, with a few pivots replicated to every tile. This
   merges a large set of near-duplicates into one component with linear work.
2. The *residual* members, those outside the group's largest component, are compared with all other
   members, tile by tile. No edge is missed, and members of the largest component are never compared
   with each other again.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from linewise.llm.arrays import (
    slice_by_budget,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_lengths,
    segment_sums,
)
from linewise.llm.components import EDGES_SCHEMA, connected_components
from linewise.llm.scratch import ScratchDir

#: Returns a mask of the row index pairs that match. Each call has at most one left row per tile.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: Builds a pair predicate from a batch of members and the tile id of each member.
Matcher = Callable[[pa.RecordBatch, np.ndarray], PairPredicate]
#: Drops or regroups members of skewed groups. Every matching pair must still share some group.
#: It may set ``aloof`` on members to assert that no two flagged members of a group match.
CandidateFilter = Callable[[DataFrame], DataFrame]

_MEMBERS_PER_PIVOT = 32


@dataclass(frozen=True)
class TileSize:
    """Target average size of a tile, in members and in bytes."""

    members: int = 512
    bytes: int = 2 << 20


def _merge_labels(
    tile_sizes: np.ndarray,
    is_aloof: np.ndarray,
    labels: np.ndarray,
    predicate: PairPredicate,
) -> np.ndarray:
    """Merge the labels of matching members within each tile.

    Each iteration compares one probe per tile with the later members that have a different label.
    Members flagged ``aloof`` cannot match each other and sort last, so a tile is finished once its
    probe reaches the first of them.
    """
    offsets = sizes_to_offsets(tile_sizes)
    probes, ends = offsets[:-1], offsets[1:]
    while not is_aloof[probes].all():
        probes, ends = probes[~is_aloof[probes]], ends[~is_aloof[probes]]
        n_remaining = ends - probes - 1
        left = np.repeat(probes, n_remaining)
        right = concat_ranges(probes + 1, n_remaining)
        labels_differ = labels[left] != labels[right]
        left = left[labels_differ]
        right = right[labels_differ]
        if (is_match := predicate(left, right)).any():
            label_map = np.arange(len(labels))
            label_map[labels[right[is_match]]] = labels[left[is_match]]
            labels = label_map[labels]
        is_active = segment_sums(labels_differ, n_remaining) > 0
        probes = probes[is_active] + 1
        ends = ends[is_active]
    return labels


def _link_members(
    members: pa.RecordBatch, tile_sizes: np.ndarray, matcher: Matcher
) -> pa.RecordBatch:
    """Return one edge for each root that is merged into another within its tile."""
    tile_ids = segment_ids(tile_sizes)
    roots = np.asarray(members["root"])
    local_roots = tile_ids * len(roots) + np.unique(roots, return_inverse=True)[1]
    _, representatives, component_ids = np.unique(
        local_roots, return_index=True, return_inverse=True
    )
    is_aloof = np.asarray(members["aloof"])
    labels = _merge_labels(
        tile_sizes, is_aloof, representatives[component_ids], matcher(members, tile_ids)
    )
    merged = representatives[labels[representatives] != representatives]
    return pa.record_batch({"node": roots[merged], "root": roots[labels[merged]]})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile, so that no tile spans two batches."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch]) if carryover else batch
        last_tile_start = len(batch) - run_lengths(np.asarray(batch["tile"]))[-1]
        yield batch[:last_tile_start]
        carryover = [batch[last_tile_start:]]
    yield from carryover


def _link_tiles(
    matcher: Matcher, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        tile_sizes = run_lengths(np.asarray(batch["tile"]))
        offsets = sizes_to_offsets(tile_sizes)
        for tile_slice in slice_by_budget(
            segment_sums(np.asarray(batch["weight"]), tile_sizes), budget
        ):
            members = batch[offsets[tile_slice.start] : offsets[tile_slice.stop]]
            yield _link_members(members, tile_sizes[tile_slice], matcher)


def _hash_partition(n_partitions: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("node", lit(seed)), n_partitions)


def _build_pivot_tiles(members: DataFrame, skewed_groups: DataFrame) -> DataFrame:
    n_partitions = coalesce("parts", lit(1))
    is_pivot = _hash_partition(n_partitions * _MEMBERS_PER_PIVOT, seed=1) == 0
    partition_ids = when(is_pivot, sequence(lit(0), n_partitions - 1)).otherwise(
        array(_hash_partition(n_partitions))
    )
    return (
        members.join(skewed_groups, "group", "left")
        .withColumn("part", explode(partition_ids))
        .withColumns({"tile": xxhash64("group", "part"), "root": col("node")})
    )


def _build_residual_tiles(
    labelled_members: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Partition each group and build a tile for each partition pair that may have a missing edge.

    Partitions of unflagged residual members are numbered first and paired with every partition.
    Partitions of ``aloof`` residual members and of the largest component follow, and are paired
    only with partitions from the other two categories.
    """
    load = col("load")
    aloof_load = col("load") * col("aloof").cast("int")
    components = labelled_members.groupBy("group", "root").agg(
        struct(
            F.sum(load).alias("all"),
            "root",
            F.sum(load - aloof_load).alias("ordinary"),
            F.sum(aloof_load).alias("aloof"),
        ).alias("loads")
    )
    largest = F.max("loads")
    residual_counts = [
        ceil(F.sum(f"loads.{category}") - largest[category]).alias(f"{category}_parts")
        for category in ("ordinary", "aloof")
    ]
    partition_counts = components.groupBy("group").agg(
        largest["root"].alias("largest"),
        ceil(largest["all"]).alias("main_parts"),
        *residual_counts,
    )

    def choose_by_category(
        if_ordinary: Column, if_aloof: Column, if_main: Column
    ) -> Column:
        is_main = col("root") == col("largest")
        return (
            when(is_main, if_main).when(col("aloof"), if_aloof).otherwise(if_ordinary)
        )

    n_ordinary, n_aloof, n_main = (
        col(f"{category}_parts") for category in ("ordinary", "aloof", "main")
    )
    partition_id = choose_by_category(
        _hash_partition(n_ordinary),
        n_ordinary + _hash_partition(n_aloof),
        n_ordinary + n_aloof + _hash_partition(n_main),
    )
    n_pairs = choose_by_category(
        n_ordinary + n_aloof + n_main, n_ordinary + n_main, n_ordinary + n_aloof
    )
    pair_index = col("turn")
    paired_id = choose_by_category(
        pair_index,
        when(pair_index < n_ordinary, pair_index).otherwise(pair_index + n_aloof),
        pair_index,
    )
    return (
        labelled_members.join(
            scratch.store(partition_counts.filter(n_ordinary + n_aloof > 0)), "group"
        )
        .withColumn("turn", explode(sequence(lit(0), n_pairs - 1)))
        .withColumn(
            "tile",
            xxhash64(
                "group",
                least(partition_id, paired_id),
                greatest(partition_id, paired_id),
            ),
        )
    )


def _materialize_with_skewed_groups(
    members: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Materialize the members and the partition count (``parts``) of each skewed group."""
    members = scratch.store(members)
    partition_counts = members.groupBy("group").agg(ceil(F.sum("load")).alias("parts"))
    return members, scratch.store(partition_counts.filter(col("parts") > 1))


def find_linked_components(
    members: DataFrame,
    matcher: Matcher,
    weight: Column,
    scratch: ScratchDir,
    tile: TileSize = TileSize(),
    sift: CandidateFilter | None = None,
) -> DataFrame:
    """Return the connected components of the graph whose edges are matching pairs within a group.

    Args:
        members: BIGINT ``group`` and ``node`` columns, plus any columns the predicate needs.
            Groups may overlap.
        matcher: Builds the pair predicate, which must be symmetric.
        weight: The size of a member in bytes.
        scratch: Storage for intermediate and final results.
        tile: How much data a task compares at once. Does not affect the result.
        sift: Optional prefilter for skewed groups, called only if there are any.

    Returns:
        ``(node, root)`` for each node with an edge, where root is the component's smallest node.
    """
    payload_columns = [
        name for name in members.columns if name not in ("group", "node")
    ]
    load = least(greatest(weight / tile.bytes, lit(1 / tile.members)), lit(1.0))
    tiling_columns = {
        "weight": weight.cast("bigint"),
        "load": load,
        "aloof": lit(False),
    }
    members, skewed_groups = _materialize_with_skewed_groups(
        members.withColumns(tiling_columns), scratch
    )
    if sift and not skewed_groups.isEmpty():
        filtered_members = sift(members.join(skewed_groups, "group", "semi")).select(
            members.columns
        )
        unskewed_members = members.join(skewed_groups, "group", "anti")
        members, skewed_groups = _materialize_with_skewed_groups(
            unskewed_members.unionByName(filtered_members), scratch
        )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return (
            tiles.select("tile", "aloof", "root", "weight", *payload_columns)
            .repartition("tile")
            .sortWithinPartitions("tile", "aloof")
            .mapInArrow(partial(_link_tiles, matcher, tile.bytes), EDGES_SCHEMA)
        )

    edges = find_edges(_build_pivot_tiles(members, skewed_groups))
    roots = connected_components(scratch.store(edges), scratch)
    if skewed_groups.isEmpty():
        return roots

    labelled_members = members.join(skewed_groups, "group", "semi").join(
        roots, "node", "left"
    )
    labelled_members = scratch.store(
        labelled_members.withColumn("root", coalesce("root", "node"))
    )
    edges = find_edges(_build_residual_tiles(labelled_members, scratch))
    return connected_components(scratch.store(roots.unionByName(edges)), scratch)
