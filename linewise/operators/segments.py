"""Split sequences into segments at delimiters and rank the segments by total.

The operators take *entries*: rows with the columns of an ``Ordering``, a boolean ``opens`` that
is true at the start of a new segment, and a nullable ``amount``. A plain delimiter starts a
segment and has no amount. Segments without amounts are numbered but never reported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    greatest,
    lit,
    row_number,
    when,
)

from linewise.functions.lists import take_largest, list_sum
from linewise.operators.blocks import (
    PrefixAggregate,
    Ordering,
    cumulative_frame,
    unbounded_frame,
    with_block,
    with_prefix_aggregates,
)


def segment_by_delimiter(
    entries: DataFrame, ordering: Ordering, ties: Sequence[str] = ()
) -> DataFrame:
    """Add a ``segment`` column: 1 plus the running count of segment starts.

    Here ``opens`` may also be a count, for an entry that represents several delimiters.
    """
    opens = col("opens").cast("long")
    prefix_df = with_prefix_aggregates(
        entries, ordering, ties=ties, segment=PrefixAggregate.sum(opens)
    )
    return prefix_df.withColumn("segment", col("segment") + opens + 1)


def segment_totals(
    entries: DataFrame, ordering: Ordering, ties: Sequence[str] = ()
) -> DataFrame:
    """Return each segment's ``total``, ``n_amounts``, and first and last amount positions."""
    amounts_df = segment_by_delimiter(entries, ordering, ties).filter(
        col("amount").isNotNull()
    )
    return amounts_df.groupBy(*ordering.keys, "segment").agg(
        F.sum("amount").alias("total"),
        count("*").alias("n_amounts"),
        F.min(ordering.order).alias(f"first_{ordering.order}"),
        F.max(ordering.order).alias(f"last_{ordering.order}"),
    )


def build_digest(
    entries: DataFrame, group_cols: Sequence[str], order_col: str, k: int
) -> DataFrame:
    """Reduce each group of consecutive entries to a *digest* of at most ``k + 2`` entries.

    A digest can replace its entries when computing the top ``k`` segments. It keeps the totals of
    the first and last segments, which may extend beyond the group, and of the ``k`` largest in
    between. The rest are only counted in ``n_omitted``, which is also a required input column.
    Digests of adjacent groups can be merged by applying this function again.
    """
    order_window = Window.partitionBy(*group_cols).orderBy(order_col)
    n_starts = count_if("opens")
    runs_df = (
        entries.withColumns(
            {
                "_run": n_starts.over(cumulative_frame(order_window)),
                "_last_run": n_starts.over(unbounded_frame(order_window)),
            }
        )
        .groupBy(
            *group_cols, "_run", (col("_run") == col("_last_run")).alias("_is_last")
        )
        .agg(
            F.min(order_col).alias(order_col),
            F.sum("amount").alias("amount"),
            F.sum("n_omitted").alias("n_omitted"),
        )
        .withColumn("opens", col("_run") > 0)
        .withColumn("_inner", when(col("opens") & ~col("_is_last"), col("amount")))
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc_nulls_last("_inner"), order_col
    )
    n_dropped = greatest(count("_inner").over(unbounded_frame(rank_window)) - k, lit(0))
    n_omitted = n_dropped + F.sum("n_omitted").over(unbounded_frame(rank_window))
    is_top_k = col("_inner").isNotNull() & (row_number().over(rank_window) <= k)
    ranked_df = runs_df.withColumns(
        {
            "n_omitted": when(col("_is_last"), n_omitted).otherwise(0),
            "_is_kept": is_top_k | col("_is_last") | ~col("opens"),
        }
    )
    return ranked_df.filter("_is_kept").select(
        *group_cols, order_col, "opens", "amount", "n_omitted"
    )


def block_digests(entries: DataFrame, ordering: Ordering, k: int) -> DataFrame:
    """Build one digest per block; see ``build_digest``."""
    blocks_df = with_block(entries, ordering).withColumn("n_omitted", lit(0))
    return build_digest(blocks_df, ordering.block_keys, ordering.order, k)


def digest_summary(
    digest: DataFrame, keys: Sequence[str], **top_counts: int
) -> DataFrame:
    """Compute ``n_segments`` and top-k sums from a single digest per key.

    ``top_counts`` maps each output column name to the number of largest segments to sum.
    """
    top_sums = [
        list_sum(take_largest(collect_list("amount"), k)).alias(name)
        for name, k in top_counts.items()
    ]
    n_segments = count("amount") + F.sum("n_omitted")
    summary_df = digest.groupBy(*keys).agg(n_segments.alias("n_segments"), *top_sums)
    return summary_df.filter(col("n_segments") > 0)


def top_segments(
    entries: DataFrame, ordering: Ordering, **top_counts: int
) -> DataFrame:
    """Return each key's segment count and top-k sums; see ``digest_summary``.

    The entries are shuffled once; later stages process only each block's digest.
    """
    k = max(top_counts.values())
    digest = build_digest(
        block_digests(entries, ordering, k), ordering.keys, ordering.order, k
    )
    return digest_summary(digest, ordering.keys, **top_counts)
