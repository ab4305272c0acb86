"""Plan which nodes to delete from a hierarchy to bring its root total within a limit.

Each deletion changes the totals that the next choice depends on, so a key's steps are planned in a
single task. That task receives only the candidates: the root, the next node to delete and the top
nodes by weight. Spark pre-aggregates the *folders* (leaf sizes summed per path) by candidate. The
task emits steps for as long as no omitted node could affect the choice. If the plan is incomplete,
Spark applies those steps and doubles the candidate count, so the number of passes is at most
logarithmic in the number of nodes per key.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)

from linewise.functions.numbers import WIDE_DECIMAL
from linewise.functions.paths import ROOT, hash_path_prefixes
from linewise.operators.folds import scan_in_order, scan_in_chunks
from linewise.operators.joins import hash_salt, salted_join
from linewise.operators.ranking import top_k
from linewise.session import checkpoint

NODES_PER_TASK = 50_000


def _identify_nodes(folders: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each folder's size and node ids, followed by each distinct node's id and path."""
    node_paths = {}
    for *key, names, size in folders:
        encoded_path, nodes = hash_path_prefixes(names)
        node_paths.update(
            {(*key, node_id): (encoded_path, end) for node_id, end in nodes}
        )
        yield *key, size, [node_id for node_id, _ in nodes], None, None
    for (*key, node_id), (encoded_path, end) in node_paths.items():
        yield *key, None, None, node_id, encoded_path[:end].decode()


class _DiskUsage:
    """Tracks the totals of nodes numbered in path order, keeping the candidates sorted by total."""

    def __init__(self, folders: list[tuple[int, list[int]]], root: int) -> None:
        self.totals = Counter()
        self._n_folders = Counter()
        self._folders = dict(enumerate(folders))
        self._below = defaultdict(list)
        self._root = root
        for folder_id, (size, nodes) in self._folders.items():
            for node in nodes:
                self.totals[node] += size
                self._n_folders[node] += 1
                self._below[node].append(folder_id)
        self._ranked = sorted(
            (total, node) for node, total in self.totals.items() if node != root
        )

    def choose(self, excess: int) -> tuple[int, int] | None:
        """Return the smallest (total, node) above ``excess``, else the largest, or None if empty."""
        if not self._ranked:
            return None
        return self._ranked[
            bisect_left(self._ranked, (min(excess + 1, self._ranked[-1][0]),))
        ]

    def delete(self, target_node: int) -> None:
        """Remove the folders under a node and subtract their sizes from all affected totals."""
        freed_by_node = Counter()
        for folder_id in self._below.pop(target_node):
            size, nodes = self._folders.pop(folder_id, (0, []))
            freed_by_node.update(dict.fromkeys(nodes, size))
            self._n_folders.subtract(nodes)
        for node, size in freed_by_node.items():
            if node != self._root:
                del self._ranked[bisect_left(self._ranked, (self.totals[node], node))]
                if self._n_folders[node]:
                    insort(self._ranked, (self.totals[node] - size, node))
            self.totals[node] -= size


def _choose_deletions(records: Iterator[tuple], limit: int) -> Iterator[tuple]:
    """Yield one key's next steps, then a sentinel with a null node if the plan may be incomplete.

    A non-null ``bound_node`` means that nodes were omitted, and that all of them rank after its
    weight and node number regardless of how many leaves are deleted.
    """
    (step_no, root, bound_weight, bound_node), _, _ = next(records)
    usage = _DiskUsage([(int(size), nodes) for _, size, nodes in records], root)
    first_step = step_no
    while (excess := usage.totals[root] - limit) > 0:
        choice = usage.choose(excess)
        if bound_node is not None and step_no > first_step:
            if (
                not choice
                or bound_weight > excess
                or (-choice[0], choice[1]) > (-bound_weight, bound_node)
            ):
                yield step_no, None, None
                return
        if not choice:
            return
        freed, node = choice
        yield step_no, node, freed
        usage.delete(node)
        step_no += 1


def _folder_node_links(folders: DataFrame) -> DataFrame:
    """Explode each folder into one row per ``node_id`` that it rolls up to."""
    return folders.withColumn("node_id", explode("node_ids")).drop("node_ids")


def _join_folder_nodes(
    folders: DataFrame, nodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return salted_join(
        _folder_node_links(folders), nodes, [*keys, "node_id"], hash_salt("folder")
    )


def _select_candidate_nodes(
    folders: DataFrame,
    node_names: DataFrame,
    keys: Sequence[str],
    limit: int,
    n_nodes: int,
) -> DataFrame:
    """Select candidate nodes for each key over the limit and assign ``number`` in path order.

    A node's weight is the sum of its positive sizes, an upper bound on its total after any deletion.
    """
    nodes = checkpoint(
        _folder_node_links(folders)
        .groupBy(*keys, "node_id")
        .agg(
            F.sum("size").alias("total"),
            F.sum(greatest("size", lit(0))).alias("weight"),
            F.max("step_no").alias("step_no"),
        )
        .join(node_names, [*keys, "node_id"])
    )
    is_root = col("node") == ROOT
    total = col("total")
    roots = nodes.filter(is_root & (total > limit))
    excess_by_key = roots.select(*keys, (total - limit).alias("excess"))
    non_roots = salted_join(
        nodes.filter(~is_root), excess_by_key, keys, hash_salt("node_id")
    )
    is_too_small = total <= col("excess")
    sort_order = [
        is_too_small,
        when(is_too_small, -total).otherwise(total),
        col("node"),
    ]
    next_deletion = top_k(non_roots, keys, sort_order, 1).select(nodes.columns)
    top_by_weight = top_k(non_roots, keys, [desc("weight"), col("node")], n_nodes)
    return (
        top_by_weight.unionByName(roots.union(next_deletion), allowMissingColumns=True)
        .groupBy(nodes.columns)
        .agg(bool_or(col("place") == n_nodes).alias("is_bound"))
        .withColumn(
            "number", row_number().over(Window.partitionBy(*keys).orderBy("node"))
        )
    )


def _plan_steps(
    folders: DataFrame, candidates: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    merged_folders = (
        _join_folder_nodes(folders, candidates.select(*keys, "node_id", "number"), keys)
        .groupBy(*keys, "folder", "size")
        .agg(sort_array(collect_list("number")).alias("numbers"))
        .groupBy(*keys, "numbers")
        .agg(F.sum("size").alias("size"))
    )
    root = F.max(when(col("node") == ROOT, col("number")))
    bound_cols = [
        F.max(when(col("is_bound"), col(name))) for name in ("weight", "number")
    ]
    headers = candidates.groupBy(*keys).agg(
        struct(F.max("step_no"), root, *bound_cols).alias("header")
    )
    # Header rows have a null size, so they sort first.
    return scan_in_order(
        headers.unionByName(merged_folders, allowMissingColumns=True),
        keys,
        order="size",
        values=["header", "size", "numbers"],
        scan=partial(_choose_deletions, limit=limit),
        schema=f"step_no int, number int, freed {WIDE_DECIMAL}",
    ).join(
        candidates.select(*keys, "number", "node_id", "node"), [*keys, "number"], "left"
    )


def cleanup_plan(
    leaves: DataFrame,
    keys: Sequence[str],
    size_col: str,
    limit: int,
    n_nodes: int = NODES_PER_TASK,
) -> DataFrame:
    """Return each key's deletions as ``step_no``, ``node`` and ``freed`` (a ``WIDE_DECIMAL``).

    While the root's total exceeds ``limit``, the plan deletes the smallest non-root node whose total
    is strictly above the excess, or else the largest. Ties are broken by node path, in code point
    order.

    Args:
        leaves: Rows with the key columns, a non-empty ``path`` array of names, and a size.
        keys: Columns that identify a hierarchy.
        size_col: The size column; sizes may be negative.
        limit: The maximum allowed total for the root.
        n_nodes: The initial number of candidate nodes per key. It does not affect the result.
    """
    sizes = leaves.groupBy(*keys, "path").agg(
        F.sum(col(size_col).cast(WIDE_DECIMAL)).alias("size")
    )
    schema = f"size {WIDE_DECIMAL}, node_ids array<binary>, node_id binary, node string"
    with_ids = scan_in_chunks(sizes, keys, "path", _identify_nodes, schema)
    with_ids = checkpoint(with_ids.withColumn("folder", monotonically_increasing_id()))
    has_node = col("node").isNotNull()
    node_names = with_ids.filter(has_node).select(*keys, "node_id", "node").distinct()
    folders = (
        with_ids.filter(~has_node).drop("node_id", "node").withColumn("step_no", lit(1))
    )

    plans = []
    while True:
        candidates = checkpoint(
            _select_candidate_nodes(
                folders, node_names, keys, limit, n_nodes << len(plans)
            )
        )
        steps = checkpoint(_plan_steps(folders, candidates, keys, limit))
        plans.append(steps.filter(has_node).select(*keys, "step_no", "node", "freed"))
        pending_keys = steps.filter(~has_node).select(*keys, "step_no")
        if pending_keys.isEmpty():
            return reduce(DataFrame.union, plans)
        folders = salted_join(
            folders.drop("step_no"), pending_keys, keys, hash_salt("folder")
        )
        deleted_folders = _join_folder_nodes(
            folders, steps.select(*keys, "node_id"), keys
        ).select("folder")
        folders = checkpoint(folders.join(deleted_folders, "folder", "anti"))
