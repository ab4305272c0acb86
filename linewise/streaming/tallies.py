"""Incremental additive aggregates over lines, which may arrive in any order and arbitrarily late."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    pmod,
    struct,
    zeroifnull,
)

from linewise.functions.numbers import floor_div
from linewise.logs import packs, ranges, rounds
from linewise.logs.kind import LINE_ORDERING, LINE_KEY, LOG_KEY, LogKind
from linewise.operators.blocks import BLOCK, with_block
from linewise.session import checkpoint
from linewise.sinks.tables import KeyedTable
from linewise.streaming.carry import StateSpec, start_stateful_query
from linewise.streaming.gains import AdditiveMetrics
from linewise.streaming.job import StreamJob
from linewise.streaming.lines import maintain_summaries, quarantine_rejected

_WORD_BITS = 64


def aggregate_distinct_lines(
    job: StreamJob,
    name: str,
    lines: DataFrame,
    metrics: AdditiveMetrics,
    compute_deltas: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate each line once, even if duplicated or late, and return the stream of totals.

    The state is one bitmap of seen line numbers per log and block. ``compute_deltas`` receives a
    batch's unseen lines, including duplicates within the batch, and returns the deltas to add to
    ``metrics``.
    """
    word_keys = [*LINE_ORDERING.block_keys, "word"]

    def update_state(
        batch_df: DataFrame, state_df: DataFrame, batch_id: int
    ) -> DataFrame:
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod("seq", lit(_WORD_BITS))
        )
        with_bits = batch_df.withColumns(
            {"word": floor_div(col("seq"), _WORD_BITS), "bit": bit_mask}
        )
        seen = state_df.select(*LINE_ORDERING.block_keys, inline("seen"))
        is_new = col("bit").bitwiseAND(zeroifnull("bits")) == 0
        metrics.add(
            compute_deltas(with_bits.join(seen, word_keys, "left").filter(is_new)),
            batch_id,
        )
        return (
            seen.union(with_bits.select(*word_keys, "bit"))
            .groupBy(*word_keys)
            .agg(bit_or("bits").alias("bits"))
            .groupBy(*LINE_ORDERING.block_keys)
            .agg(collect_list(struct("word", "bits")).alias("seen"))
        )

    state_spec = StateSpec(
        [*LOG_KEY, BLOCK], "seen array<struct<word:bigint,bits:bigint>>"
    )
    lines_with_block = with_block(lines.select(*LINE_KEY, "line"), LINE_ORDERING)
    start_stateful_query(job, name, lines_with_block, state_spec, update_state)
    return metrics.totals()


def _maintain_sums(
    job: StreamJob,
    kind: LogKind,
    lines: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
) -> KeyedTable:
    def compute_deltas(new_lines: DataFrame) -> DataFrame:
        quarantine_rejected(job, kind, new_lines)
        return summarize(new_lines)

    metrics = AdditiveMetrics(
        job, f"{kind.name}_gains", summarize(lines).schema, LOG_KEY
    )
    return maintain_summaries(
        job,
        kind,
        aggregate_distinct_lines(
            job, f"{kind.name}_seen", lines, metrics, compute_deltas
        ),
    )


def keep_rule_scores(job: StreamJob, lines: DataFrame, rules: DataFrame) -> KeyedTable:
    """Incrementally maintain the result of ``rounds.summarize``."""
    return _maintain_sums(
        job, rounds.ROUND, lines, partial(rounds.summarize, rules=rules)
    )


def keep_pair_counts(job: StreamJob, lines: DataFrame) -> KeyedTable:
    """Incrementally maintain the result of ``ranges.summarize``."""
    return _maintain_sums(job, ranges.RANGE, lines, ranges.summarize)


def keep_item_weights(job: StreamJob, lines: DataFrame) -> KeyedTable:
    """Incrementally maintain ``packs.summarize``, keeping each line group's letters in state."""
    schema = "log_id string, halves_weight bigint, groups_weight bigint"
    metrics = AdditiveMetrics(job, "pack_gains", schema, LOG_KEY)

    def update_state(slots: DataFrame, state_df: DataFrame, batch_id: int) -> DataFrame:
        groups = checkpoint(
            packs.merge_slots(slots.union(state_df.select(*slots.columns)))
        )
        metrics.add(
            packs.sum_group_weights(groups),
            batch_id,
            less=packs.sum_group_weights(state_df),
        )
        return groups

    state_spec = StateSpec(
        packs.GROUP_KEY, ", ".join(f"{name} bigint" for name in packs.SLOT_COLUMNS)
    )
    start_stateful_query(
        job, "pack_groups", packs.assign_slots(lines), state_spec, update_state
    )
    return maintain_summaries(job, packs.PACK, metrics.totals())


def maintain_line_counts(job: StreamJob, lines: DataFrame) -> KeyedTable:
    """Maintain each log's distinct line count, ``n_lines``."""

    def count_lines(new_lines: DataFrame) -> DataFrame:
        return new_lines.groupBy(*LOG_KEY).agg(count_distinct("seq").alias("n_lines"))

    metrics = AdditiveMetrics(
        job, "line_gains", "log_id string, n_lines bigint", LOG_KEY
    )
    return job.upsert(
        "line_counts",
        aggregate_distinct_lines(job, "lines_seen", lines, metrics, count_lines),
        LOG_KEY,
    )
