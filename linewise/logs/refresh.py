"""Incremental refresh of answers when late-arriving lines revise previously loaded data."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from linewise.functions.times import week_start
from linewise.logs import amounts
from linewise.logs.amounts import AMOUNT
from linewise.logs.kind import LINE_ORDERING, LINE_KEY, LOG_KEY
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.operators.blocks import BLOCK, ROWS, pack_blocks, with_block
from linewise.session import cached, checkpoint, run_concurrently
from linewise.sinks.groups import GroupStore
from linewise.sinks.outputs import Outputs


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.select(*LINE_ORDERING.block_keys, inline(ROWS))


class LineStore:
    """Stores deduplicated log lines, grouped by block. All operations are idempotent.

    Args:
        outputs: The job's output directory.
        name: The store name.
        fields: DDL for the line columns other than ``log_id`` and ``seq``.
    """

    def __init__(
        self, outputs: Outputs, name: str, fields: str = "line string"
    ) -> None:
        schema = (
            f"log_id string, {BLOCK} bigint, {ROWS} array<struct<seq bigint, {fields}>>"
        )
        self._blocks = GroupStore(outputs, name, schema, LINE_ORDERING.block_keys)

    def merged_with(self, lines: DataFrame) -> DataFrame:
        """Return the blocks affected by ``lines``, with the new and stored lines merged in order."""
        new_lines = with_block(lines, LINE_ORDERING)
        stored_lines = self.read(new_lines.select(*LINE_ORDERING.block_keys).distinct())
        return pack_blocks(stored_lines.unionByName(new_lines), LINE_ORDERING)

    def replace(self, blocks: DataFrame) -> None:
        """Overwrite the affected blocks with the result of ``merged_with``."""
        self._blocks.replace(blocks)

    def read(self, only: DataFrame) -> DataFrame:
        """Return the stored lines for the log or block keys in ``only``."""
        return _explode_blocks(self._blocks.read(only))

    def whole_logs(self, lines: DataFrame) -> DataFrame:
        """Store ``lines`` and return all stored lines of the affected logs."""
        self.replace(self.merged_with(lines))
        return _explode_blocks(
            self._blocks.read_last_with(lines.select(*LOG_KEY).distinct())
        ).drop(BLOCK)


class SegmentStore:
    """Stores parsed amount lines, per-block digests, and the answers after each load.

    A load reads and recomputes only the affected blocks. Stored digests are reused for the rest of
    the log, regardless of its length.

    Attributes:
        entries: The stored lines.
        revisions: The answers for the logs in each weekly load. A commit to this table marks the
            load as complete.
    """

    def __init__(self, outputs: Outputs, parameters: Parameters = DEFAULTS) -> None:
        self._outputs = outputs
        self._parameters = parameters
        self.entries = LineStore(outputs, "amount_entries", "opens boolean, amount int")
        self._digests = outputs.keyed_table(
            "amount_digests",
            f"log_id string, {BLOCK} bigint, digest {amounts.DIGEST_TYPE}",
            key=LINE_ORDERING.block_keys,
        )
        self.revisions = outputs.table(
            "amount_revisions",
            "log_id string, week_start date, largest_total bigint, top_three_total bigint",
        )

    def merge(self, lines: DataFrame) -> DataFrame:
        """Store ``lines``, in any order, and return ``amounts.summarize`` of their full logs."""
        blocks = checkpoint(self.entries.merged_with(amounts.parse_entries(lines)))
        digests = amounts.build_block_digests(_explode_blocks(blocks), self._parameters)
        writes = [
            partial(self.entries.replace, blocks),
            partial(
                self._digests.upsert,
                amounts.pack_digests(digests, LINE_ORDERING.block_keys),
            ),
        ]
        run_concurrently(lines.sparkSession, writes)

        stored = self._digests.read(only=lines.select(*LOG_KEY).distinct())
        merged = amounts.merge_digests(
            stored.select(*LOG_KEY, inline("digest")), self._parameters
        )
        return amounts.summarize_digest(merged, self._parameters)

    def load(self, lines: DataFrame, week: date) -> None:
        """Merge one load and refresh the answers of the affected logs. Each step is idempotent."""
        # Cache the lines because the merge reads them three times: block keys, entries, log keys.
        with cached(lines.select(*LINE_KEY, "line")) as cached_lines:
            summary = checkpoint(self.merge(cached_lines))
        self._outputs.answers.upsert(AMOUNT.label(summary))
        revision = summary.withColumn("week_start", lit(week))
        self.revisions.append_batch(revision, week.toordinal())

    def load_weekly(self, lines: DataFrame) -> None:
        """Run one load per week of ``ts``, oldest first, skipping weeks already committed."""
        ts = col("ts")
        committed_weeks = self.revisions.versions()
        for (monday,) in sorted(lines.select(week_start(ts)).distinct().collect()):
            if monday.toordinal() not in committed_weeks:
                self.load(
                    lines.filter((ts >= monday) & (ts < monday + timedelta(weeks=1))),
                    monday,
                )
