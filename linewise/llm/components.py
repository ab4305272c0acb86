"""Connected components by iterative graph contraction.

Each task contracts a bounded batch of edges into stars. Stars that share a node are connected in
the next, smaller graph, until the remaining edges fit in one batch. Edges are never collected to
the driver.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, pmod, xxhash64

from linewise.llm.batches import rebatch
from linewise.llm.scratch import ScratchDir

EDGES_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 500_000


def _label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with their component's minimum node, using union-find."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def _contract_to_stars(
    portion: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch(batches, portion):
        nodes, endpoints = np.unique(
            np.concatenate([edges["node"], edges["root"]]), return_inverse=True
        )
        roots = _label_components(*np.split(endpoints, 2), len(nodes))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _partition_by_neighbourhood(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Co-locate edges by a random endpoint, so long chains contract regardless of input order."""
    min_hash = least(xxhash64("node", lit(seed)), xxhash64("root", lit(seed)))
    return edges.repartition(pmod(min_hash, lit(num_partitions))).sortWithinPartitions(
        min_hash
    )


def connected_components(
    edges: DataFrame, scratch: ScratchDir, portion: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every node in the edge list with the smallest node id in its connected component.

    Args:
        edges: A materialized DataFrame of undirected edges ``(node, root)``, without nulls.
        scratch: Scratch storage for the result and intermediate graphs.
        portion: Maximum number of edges a task holds in memory at once.

    Returns:
        One ``(node, root)`` row per node, including the roots.
    """
    levels: list[DataFrame] = []
    while True:
        num_partitions = max(-(-edges.count() // portion), 1)
        # The first pass keeps the existing partitioning, to shrink hub nodes before any shuffle.
        if num_partitions == 1:
            edges = edges.coalesce(1)
        elif levels:
            edges = _partition_by_neighbourhood(edges, num_partitions, len(levels))
        stars = scratch.store(
            edges.mapInArrow(partial(_contract_to_stars, portion), EDGES_SCHEMA)
        )
        if num_partitions == 1:
            break
        parents = scratch.store(
            stars.groupBy("node").agg(F.min("root").alias("parent"))
        )
        cross_edges = stars.join(parents, "node").filter(col("root") != col("parent"))
        edges = scratch.store(
            cross_edges.select("root", "parent").distinct().toDF("node", "root")
        )
        levels.append(parents)

    for parents in reversed(levels):
        labelled = parents.join(
            stars.withColumnRenamed("node", "parent"), "parent", "left"
        )
        stars = scratch.store(
            labelled.select("node", coalesce("root", "parent").alias("root"))
        )
    return stars
