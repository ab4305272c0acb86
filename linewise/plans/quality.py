"""Data quality jobs for the line tables."""

import logging
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit

from linewise.functions.numbers import sum_or_zero
from linewise.logs import LOG_KINDS, amounts, ranges, rounds
from linewise.logs.kind import LOG_KEY, LogKind
from linewise.operators.audit import audit_order
from linewise.operators.blocks import Ordering
from linewise.session import run_concurrently
from linewise.sinks.outputs import Outputs
from linewise.sources.tables import read_table

logger = logging.getLogger(__name__)

_METRICS_SCHEMA = (
    "kind string, n_rows bigint, n_null bigint, n_empty bigint, n_chars bigint, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz"
)


def audit_log_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each log for duplicate, missing and late lines, which affect order-dependent jobs."""
    line_dfs = [
        read_table(spark, data_dir, kind.table).withColumn("kind", lit(kind.name))
        for kind in LOG_KINDS
    ]
    ordering = Ordering(["kind", *LOG_KEY], "seq")
    return audit_order(reduce(DataFrame.union, line_dfs), ordering, "ts").select(
        *ordering.keys,
        col("n_distinct").alias("n_lines"),
        "n_repeats",
        col("last").alias("last_seq"),
        "n_missing",
        "n_late",
    )


def skip_malformed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid amount, round and range lines to typed tables and return the quarantined rows."""
    outputs = Outputs(spark, output)
    parsers = {
        amounts.AMOUNT: lambda lines_df: amounts.parse_entries(lines_df).distinct(),
        rounds.ROUND: rounds.parse_rounds,
        ranges.RANGE: ranges.parse_pairs,
    }
    lines_by_kind = {kind: read_table(spark, data_dir, kind.table) for kind in parsers}
    rejected_df = reduce(
        DataFrame.union,
        [kind.rejected(lines_df) for kind, lines_df in lines_by_kind.items()],
    )
    write_tasks = [
        partial(outputs.publish, f"typed_{kind.table}", parsers[kind](lines_df))
        for kind, lines_df in lines_by_kind.items()
    ]
    run_concurrently(
        spark,
        [*write_tasks, partial(outputs.quarantine.upsert, rejected_df.distinct())],
    )
    return outputs.quarantine.read()


def observe_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy every line table, collecting metrics during the write to avoid a second scan."""
    outputs = Outputs(spark, output)
    line = col("line")

    def copy_with_metrics(kind: LogKind) -> dict:
        observation = Observation()
        observed_df = read_table(spark, data_dir, kind.table).observe(
            observation,
            count("*").alias("n_rows"),
            count_if(line.isNull()).alias("n_null"),
            count_if(line == "").alias("n_empty"),
            sum_or_zero(length(line)).alias("n_chars"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        outputs.publish(f"copied_{kind.table}", observed_df)
        logger.info("copied %s: %s", kind.table, observation.get)
        return {"kind": kind.name, **observation.get}

    metrics = pa.Table.from_pylist(
        run_concurrently(
            spark, [partial(copy_with_metrics, kind) for kind in LOG_KINDS]
        )
    )
    return outputs.publish(
        "copy_metrics", spark.createDataFrame(metrics, _METRICS_SCHEMA)
    )
