"""Exact top-k inner product search using norm buckets.

A candidate can beat a query's k-th best score t only if their cosine similarity reaches the
*local threshold* t / (|query| * maximum norm in its bucket). If that exceeds one, the bucket is
skipped. High thresholds use coordinate-based pruning and low thresholds use norm-based pruning.
The remaining pairs are scored exactly. See Teflioudi et al., "LEMP: Fast Retrieval of Large Entries
in a Matrix Product", SIGMOD 2015.

Spark cogroups each block of queries with the candidate partitions (the ``shelf`` column) that may
contain a match. Each task sorts its partition into small buckets by descending norm and raises its
thresholds from one bucket to the next.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from linewise.llm.arrays import segment_ids, concat_ranges, run_lengths
from linewise.llm.batches import broadcast_by_value
from linewise.llm.scratch import ScratchDir

_BUCKET_ROWS = 512
_SEED_ROWS = 2048
_LEVELS_PER_DOUBLING = 8
_COORDINATE_THRESHOLD = 0.7
_FOCUS_COORDINATES = 6
# Bounds are computed in floating point, so widen them by this factor to absorb rounding error.
_TOLERANCE_FACTOR = 1 + 1e-6
_EXACT_DOUBLE_LIMIT = 2.0**52
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


def quantise(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component. Null and non-finite components become null."""
    scaled = transform(vector, lambda component: component.cast("double") * scale)
    return transform(
        scaled, lambda value: when(F.abs(value) < float("inf"), floor(value))
    )


class _Bucket:
    """Integer vectors stored as a zero-padded matrix, with their ids and norms."""

    def __init__(self, table: pa.Table, width: int) -> None:
        vectors = table["vector"].combine_chunks()
        sizes = np.asarray(vectors.value_lengths())
        self.ids = np.asarray(table["id"])
        self.lengths = np.asarray(table["length"])
        self.longest = self.lengths.max()
        self.integers = np.zeros((len(table), width), np.int64)
        self.integers[segment_ids(sizes), concat_ranges(0, sizes)] = np.asarray(
            vectors.flatten()
        )
        self.values = self.integers.astype(np.float64)


def _slice_into_buckets(table: pa.Table) -> Iterator[pa.Table]:
    return (
        table.slice(start, _BUCKET_ROWS) for start in range(0, len(table), _BUCKET_ROWS)
    )


def _build_buckets_by_norm(candidates: pa.Table, width: int) -> list[_Bucket]:
    return [
        _Bucket(chunk, width)
        for chunk in _slice_into_buckets(candidates.sort_by([("length", "descending")]))
    ]


class _TopKSearch:
    """Searches buckets in descending norm order, given a minimum score (``floor``) per query.

    Attributes:
        floors: Each query's k-th best score, or its initial lower bound if it has under k matches.
    """

    def __init__(
        self, queries: pa.Table, buckets: list[_Bucket], width: int, k: int
    ) -> None:
        self.floors = np.asarray(queries["floor"]).copy()
        self._queries = _Bucket(queries, width)
        self._k = k
        self._focus = np.argsort(-np.abs(self._queries.values), axis=1)[
            :, :_FOCUS_COORDINATES
        ]
        self._best = np.empty((3, 0), np.int64)
        for bucket in buckets:
            thresholds = self.floors / np.maximum(
                self._queries.lengths * bucket.longest * _TOLERANCE_FACTOR, 0.5
            )
            is_high = thresholds >= _COORDINATE_THRESHOLD
            for bound_fn, mask in (self._length_bound, ~is_high), (
                self._coordinate_bound,
                is_high,
            ):
                if len(rows := np.flatnonzero(mask & (thresholds <= 1))):
                    self._verify(
                        rows, bucket, bound_fn(rows, bucket) >= self.floors[rows, None]
                    )

    def _length_bound(self, rows: np.ndarray, bucket: _Bucket) -> np.ndarray:
        return np.outer(self._queries.lengths[rows] * _TOLERANCE_FACTOR, bucket.lengths)

    def _coordinate_bound(self, rows: np.ndarray, bucket: _Bucket) -> np.ndarray:
        """Bound scores using each query's largest coordinates exactly and norms for the rest."""
        focus_dims = self._focus[rows]
        query_coords = np.take_along_axis(
            self._queries.values[rows], focus_dims, axis=1
        )
        bucket_coords = bucket.values.T[focus_dims]
        query_residual_sq = _TOLERANCE_FACTOR * self._queries.lengths[rows] ** 2 - (
            query_coords**2
        ).sum(axis=1)
        bucket_residual_sq = _TOLERANCE_FACTOR * bucket.lengths**2 - (
            bucket_coords**2
        ).sum(axis=1)
        partial_scores = np.einsum("qf,qfc->qc", query_coords, bucket_coords)
        return partial_scores + np.sqrt(query_residual_sq[:, None] * bucket_residual_sq)

    def _products(
        self, rows: np.ndarray, bucket: _Bucket, columns: np.ndarray
    ) -> np.ndarray:
        float_scores = self._queries.values[rows] @ bucket.values[columns].T
        if self._queries.longest * bucket.longest < _EXACT_DOUBLE_LIMIT:
            return float_scores.astype(np.int64)
        int_scores = self._queries.integers[rows] @ bucket.integers[columns].T
        return np.select(
            [float_scores >= 2.0**63, float_scores <= -(2.0**63)],
            [_HIGHEST, _LOWEST],
            int_scores,
        )

    def _verify(self, rows: np.ndarray, bucket: _Bucket, pair_mask: np.ndarray) -> None:
        """Score the queries and candidates that survived pruning, and update the top k."""
        rows = rows[pair_mask.any(axis=1)]
        columns = np.flatnonzero(pair_mask.any(axis=0))
        scores = self._products(rows, bucket, columns)
        ids = bucket.ids[columns]
        is_match = (scores >= self.floors[rows, None]) & (
            ids != self._queries.ids[rows, None]
        )
        row_idx, col_idx = np.nonzero(is_match)
        best = np.hstack(
            [self._best, [rows[row_idx], ids[col_idx], scores[row_idx, col_idx]]]
        )
        best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
        ranks = concat_ranges(0, run_lengths(best[0]))
        rows_with_k_matches, _, kth_scores = best[:, ranks == self._k - 1]
        self.floors[rows_with_k_matches] = kth_scores
        self._best = best[:, ranks < self._k]

    def matches(self) -> pa.Table:
        """Return the top-k candidates for each query."""
        rows, ids, scores = self._best
        return pa.table(
            {"query_id": self._queries.ids[rows], "id": ids, "score": scores}
        )


def _search_partition(
    width: int, k: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    buckets = _build_buckets_by_norm(candidates, width)
    results = [
        _TopKSearch(chunk, buckets, width, k).matches()
        for chunk in _slice_into_buckets(queries)
    ]
    empty_table = pa.table(
        dict.fromkeys(("query_id", "id", "score"), np.empty(0, np.int64))
    )
    return pa.concat_tables([empty_table, *results])


def _with_score_lower_bounds(
    queries: DataFrame, candidates: DataFrame, width: int, k: int
) -> DataFrame:
    """Add ``floor``: each query's k-th best score among the ``_SEED_ROWS`` top-norm candidates."""
    seed_candidates = (
        candidates.orderBy(desc("length"), "id").limit(_SEED_ROWS).toArrow()
    )
    seed_buckets = broadcast_by_value(
        queries.sparkSession, _build_buckets_by_norm(seed_candidates, width)
    )

    def compute_lower_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_into_buckets(pa.table(batch)):
                lower_bounds = pa.array(
                    _TopKSearch(chunk, seed_buckets.value, width, k).floors
                )
                yield from chunk.drop_columns("floor").append_column(
                    "floor", lower_bounds
                ).to_batches()

    queries = queries.withColumn("floor", lit(_LOWEST))
    return queries.mapInArrow(compute_lower_bounds, queries.schema)


def _plan_partitions(levels: list[Row], shelf_rows: int) -> tuple[Column, Column]:
    """Partition by descending norm, merging small levels into tiers and hash-splitting each tier.

    Returns:
        Expressions for a candidate's partition id and for the number of leading partitions in
        which a query can reach its score lower bound.
    """
    tiers, pending_levels, num_partitions = [], [], 0
    for level in sorted(levels, reverse=True):
        pending_levels.append(level)
        row_count = sum(stats.rows for stats in pending_levels)
        if row_count >= shelf_rows or level == min(levels):
            tier_partitions = -(-row_count // shelf_rows)
            tiers.append(
                [
                    pending_levels[0].longest,
                    float(num_partitions),
                    float(tier_partitions),
                ]
            )
            pending_levels, num_partitions = [], num_partitions + tier_partitions

    def find_last_tier(condition: Callable[[Column], Column]) -> tuple[Column, Column]:
        matching = F.filter(
            lit(tiers).cast("array<array<double>>"), lambda t: condition(t[0])
        )
        tier = try_element_at(matching, lit(-1))
        return tier[1].cast("bigint"), tier[2].cast("bigint")

    offset, tier_partitions = find_last_tier(lambda max_norm: max_norm >= col("length"))
    partition_id = offset + pmod(xxhash64("id"), tier_partitions)
    offset, tier_partitions = find_last_tier(
        lambda max_norm: max_norm * col("length") * _TOLERANCE_FACTOR >= col("floor")
    )
    return partition_id, offset + tier_partitions


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<bigint>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        vectors.filter(
            col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", sqrt(squared_norm))
    )


def top_k_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_rows: int = 8192,
    shelf_rows: int = 8192,
) -> DataFrame:
    """Find each query's ``k`` highest inner products, excluding candidates with the same id.

    Vectors must contain integers; see ``quantise``. Ties are broken by the smaller id, and if there
    are fewer than ``k`` candidates, all are returned. Rows with a null id, vector or component are
    dropped. Shorter vectors are zero-padded, and scores are clamped to the BIGINT range. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Other columns are ignored,
    and empty input yields empty output.

    Args:
        queries: Query ids and vectors.
        candidates: Candidate ids and vectors.
        k: The number of results per query, at least one.
        id_column: The integer id column in both DataFrames.
        vector_column: The vector column in both DataFrames.
        block_rows: The target number of queries per task. Does not affect the result.
        shelf_rows: The target number of candidates per task. Does not affect the result.

    Returns:
        A DataFrame with ``query_id``, ``rank`` (1-based), the candidate's id and ``score``.
    """
    with ScratchDir(queries.sparkSession, "top-k") as scratch:
        candidates = scratch.store(
            _prepare_vectors(candidates, id_column, vector_column)
        )
        norm_level = floor(log2(col("length") + 1) * _LEVELS_PER_DOUBLING).alias(
            "level"
        )
        level_stats = (
            candidates.groupBy(norm_level)
            .agg(
                count("*").alias("rows"),
                F.max("length").alias("longest"),
                F.max(size("vector")).alias("width"),
            )
            .collect()
        )
        queries = scratch.store(_prepare_vectors(queries, id_column, vector_column))
        query_count, query_width = queries.agg(
            count("*"), F.max(size("vector"))
        ).first()
        width = max([query_width or 0, *(stats.width for stats in level_stats)])
        num_blocks = max(-(-query_count // block_rows), 1)

        partition_id, num_probes = _plan_partitions(level_stats, shelf_rows)
        query_probes = scratch.store(
            _with_score_lower_bounds(queries, candidates, width, k)
        ).select(
            pmod(xxhash64("id"), lit(num_blocks)).alias("block"),
            explode(sequence(lit(0), num_probes - 1)).alias("shelf"),
            *("id", "vector", "length", "floor"),
        )
        probe_keys = query_probes.select("block", "shelf").distinct()
        replicated_candidates = candidates.withColumn("shelf", partition_id).join(
            scratch.store(probe_keys), "shelf"
        )
        matches = (
            query_probes.groupBy("block", "shelf")
            .cogroup(replicated_candidates.groupBy("block", "shelf"))
            .applyInArrow(
                lambda block, partition: _search_partition(width, k, block, partition),
                "query_id bigint, id bigint, score bigint",
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        candidate_id = col("id").alias(id_column)
        ranked = matches.select("query_id", rank.alias("rank"), candidate_id, "score")
        return scratch.keep(ranked.filter(col("rank") <= k))
