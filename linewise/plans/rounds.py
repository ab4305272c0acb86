"""Jobs on round logs: rule-based scoring and next-context prediction."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from linewise.logs import rounds
from linewise.logs.analysis import analyse
from linewise.logs.kind import LINE_KEY
from linewise.logs.rounds import ROUND
from linewise.sinks.outputs import Outputs
from linewise.sources.tables import read_table
from linewise.streaming.backfill import backfill
from linewise.streaming.tallies import keep_rule_scores

logger = logging.getLogger(__name__)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, ROUND.table), read_table(
        spark, data_dir, "score_rules"
    )


def rule_scores(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Sum each log's scores in two ways: with the code as the action and as the target outcome."""
    lines, rules = _read_inputs(spark, data_dir)
    summarize = partial(rounds.summarize, rules=rules)
    return analyse(ROUND, summarize, lines, Outputs(spark, output), strict)


def rule_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each round's outcome and score in the rule table, defaulting to a draw."""
    lines, rules = _read_inputs(spark, data_dir)
    scored = rounds.score_by_action(rounds.parse_rounds(lines), rules)
    return scored.select(*LINE_KEY, "context", "code", "outcome", "score", "has_rule")


def inverse_rule_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up the action that produces each round's target outcome.

    (context, outcome) pairs matching multiple rules are written to the ``ambiguous_rules`` output.
    """
    lines, rules = _read_inputs(spark, data_dir)
    ambiguous_rules = rounds.rules_by_outcome(rules).filter(col("n_rules") > 1)
    if (
        n_ambiguous := Outputs(spark, output)
        .publish("ambiguous_rules", ambiguous_rules)
        .count()
    ):
        logger.warning(
            "%d pairs of context and outcome have several rules", n_ambiguous
        )
    scored = rounds.score_by_target(rounds.parse_rounds(lines, any_code=True), rules)
    return scored.select(*LINE_KEY, "context", "target_outcome", "action_code", "score")


def predict_next_context(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the contexts of each log's last rounds, and select the winning action.

    Model and baseline accuracy are written to the ``accuracy`` output.
    """
    outputs = Outputs(spark, output)
    predictions = outputs.publish(
        "predictions", rounds.predict_contexts(*_read_inputs(spark, data_dir))
    )
    accuracy = predictions.agg(
        count("*").alias("n_tests"),
        avg((col("predicted") == col("context")).cast("int")).alias("model"),
        avg((col("baseline") == col("context")).cast("int")).alias("baseline"),
    )
    logger.info("accuracy: %s", outputs.publish("accuracy", accuracy).first().asDict())
    return predictions.drop("baseline")


def stream_rule_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each log's two score totals, allowing out-of-order rounds."""
    start_query = partial(
        keep_rule_scores, rules=read_table(spark, data_dir, "score_rules")
    )
    return backfill(spark, data_dir, ROUND.table, start_query, output).read()
