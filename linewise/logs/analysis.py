"""Jobs that run the log analyses, quarantine invalid input and publish the answers."""

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from linewise.functions.headers import message_id
from linewise.logs import (
    LOG_KINDS,
    amounts,
    packs,
    ranges,
    rounds,
    shells,
    signals,
    yards,
)
from linewise.logs.kind import LINE_KEY, LogKind
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.session import checkpoint, run_concurrently, settings
from linewise.sinks.outputs import Outputs
from linewise.sinks.tables import AppendTable
from linewise.sources.text_files import (
    SMALL_FILE_SETTINGS,
    empty_files,
    list_hidden_files,
    read_numbered_lines,
)

logger = logging.getLogger(__name__)

Summarizer = Callable[[DataFrame], DataFrame]

_UNKNOWN_KIND = "unknown kind"
_HIDDEN_NAME = "hidden name"


class RejectedLineError(ValueError):
    """Raised in strict mode for a line that would otherwise be quarantined."""


def analyse(
    kind: LogKind,
    summarize: Summarizer,
    lines: DataFrame,
    outputs: Outputs,
    strict: bool = False,
) -> DataFrame:
    """Summarize lines of one kind, upsert the labelled answers, and return the summary.

    Rejected lines are quarantined. In ``strict`` mode, any rejected line fails the job instead,
    before anything is written.
    """

    def publish_answers() -> DataFrame:
        summary = checkpoint(summarize(lines))
        outputs.answers.upsert(kind.revise(lines, summary))
        return summary

    if kind.rejection is None:
        return publish_answers()
    rejected = kind.rejected(lines)
    if strict:
        if row := rejected.first():
            raise RejectedLineError(f"line {row.seq} of log {row.log_id}: {row.reason}")
        return publish_answers()
    quarantine_lines = partial(outputs.quarantine.upsert, rejected.distinct())
    return run_concurrently(outputs.spark, [publish_answers, quarantine_lines])[0]


def _get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines of each known kind, plus all lines of unknown kinds."""
    unknown_kind_lines = lines.where(
        ~col("kind").isin([kind.name for kind in LOG_KINDS])
    ).select("kind", *LINE_KEY, "line", lit(_UNKNOWN_KIND).alias("reason"))
    rejected_dfs = [
        kind.rejected(lines.where(col("kind") == kind.name))
        for kind in LOG_KINDS
        if kind.rejection
    ]
    return reduce(DataFrame.union, rejected_dfs, unknown_kind_lines).distinct()


def build_analyses(
    rules: DataFrame, parameters: Parameters = DEFAULTS
) -> dict[LogKind, Summarizer]:
    """Map each of the seven log kinds to its summarizer."""
    return {
        amounts.AMOUNT: partial(amounts.summarize, parameters=parameters),
        rounds.ROUND: partial(rounds.summarize, rules=rules),
        packs.PACK: packs.summarize,
        ranges.RANGE: ranges.summarize,
        yards.YARD: yards.summarize,
        signals.signal_kind(parameters): partial(
            signals.summarize, parameters=parameters
        ),
        shells.SHELL: partial(shells.summarize, parameters=parameters),
    }


def analyse_all(
    lines: DataFrame,
    rules: DataFrame,
    outputs: Outputs,
    parameters: Parameters = DEFAULTS,
) -> None:
    """Run all seven analyses concurrently on complete logs, routing lines by the ``kind`` column.

    Writes the answers, the quarantined lines, and ``timings`` (seconds per analysis). The lines are
    first written to ``inputs``, partitioned by kind, so each analysis reads only its own partition.
    """
    with settings(lines.sparkSession, SMALL_FILE_SETTINGS):
        lines = outputs.publish("inputs", lines, partition_by=["kind"])

    def run_analysis(kind: LogKind, summarize: Summarizer) -> dict:
        start_time = time.perf_counter()
        kind_lines = lines.where(col("kind") == kind.name)
        outputs.answers.upsert(kind.revise(kind_lines, summarize(kind_lines)))
        seconds = time.perf_counter() - start_time
        logger.info("analysed the %s logs in %.1f s", kind.name, seconds)
        return {"kind": kind.name, "seconds": seconds}

    def quarantine_lines() -> None:
        outputs.quarantine.upsert(_get_rejected_lines(lines))

    jobs = [
        partial(run_analysis, *analysis)
        for analysis in build_analyses(rules, parameters).items()
    ]
    _, *timings = run_concurrently(outputs.spark, [quarantine_lines, *jobs])
    outputs.publish(
        "timings", outputs.spark.createDataFrame(pa.Table.from_pylist(timings))
    )


def _quarantine_files(
    reasons_by_file: Mapping[tuple[str, str], str], outputs: Outputs
) -> None:
    """Quarantine whole files, keyed by (kind, log_id), as rows with a null ``seq``."""
    if reasons_by_file:
        logger.warning("%d files are set aside in the quarantine", len(reasons_by_file))
        rows = [(*file, None, None, reason) for file, reason in reasons_by_file.items()]
        schema = to_arrow_schema(outputs.quarantine.schema)
        table = pa.table(list(zip(*rows, strict=True)), schema=schema)
        outputs.quarantine.upsert(outputs.spark.createDataFrame(table))


def make_file_reporter(folder: str, outputs: Outputs) -> Callable[[], None]:
    """Return a callback that quarantines invalid files that line-level validation cannot detect.

    These are hidden files and empty files of unknown kinds. Each file is reported only once.
    """
    spark = outputs.spark
    known_kinds = {kind.name for kind in LOG_KINDS}
    reported = set()

    def report_invalid_files() -> None:
        reasons_by_file = dict.fromkeys(
            empty_files(spark, folder, skip=known_kinds), _UNKNOWN_KIND
        )
        reasons_by_file |= dict.fromkeys(list_hidden_files(spark, folder), _HIDDEN_NAME)
        _quarantine_files(
            {file: reasons_by_file[file] for file in reasons_by_file.keys() - reported},
            outputs,
        )
        reported.update(reasons_by_file)

    return report_invalid_files


def ingest_folder(folder: str, outputs: Outputs) -> AppendTable:
    """Ingest a folder's text files into the ``lines`` table, adding a ``message_id`` to each line.

    The table is partitioned by kind, and previously ingested lines are skipped. Hidden files are
    quarantined.
    """
    _quarantine_files(
        dict.fromkeys(list_hidden_files(outputs.spark, folder), _HIDDEN_NAME), outputs
    )
    lines = read_numbered_lines(outputs.spark, folder).withColumn(
        "message_id", message_id(*LINE_KEY)
    )
    lines_table = outputs.table("lines", lines.schema, partition_by=["kind"])
    with settings(outputs.spark, SMALL_FILE_SETTINGS):
        lines_table.merge(lines, LINE_KEY)
    return lines_table


def analyse_folder(
    folder: str, rules: DataFrame, outputs: Outputs, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Run all analyses on a folder of text files and return the shared answers table."""

    def analyse_lines() -> None:
        analyse_all(
            read_numbered_lines(outputs.spark, folder), rules, outputs, parameters
        )

    run_concurrently(
        outputs.spark, [analyse_lines, make_file_reporter(folder, outputs)]
    )
    return outputs.answers.read()
