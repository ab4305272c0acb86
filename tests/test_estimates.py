"""Check that approximation and prediction jobs stay within their documented error bounds."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from linewise.logs.rounds import predict_contexts
from linewise.plans.amounts import approx_segment_quantiles
from linewise.plans.amounts_sql import SEGMENT_TOTALS_SQL
from linewise.plans.records import approx_distinct_keys
from linewise.plans.rounds import predict_next_context
from linewise.sinks.outputs import Outputs
from linewise.sources.tables import read_table
from tests.brute_force import read_logs
from tests.compare import assert_rows, fetch, rows_of


def test_approx_quantiles_are_actual_totals_within_rank_tolerance(spark, data_dir):
    totals = sorted(row[2] for row in fetch(data_dir, SEGMENT_TOTALS_SQL))
    result = sorted(rows_of(approx_segment_quantiles(spark, data_dir)))

    assert [row[:2] for row in result] == [
        (pct, len(totals)) for pct in (25, 50, 75, 90, 99)
    ]
    for pct, n, estimate in result:
        min_rank = bisect_left(totals, estimate) + 1
        max_rank = bisect_right(totals, estimate)
        tolerance = 0.002 * n + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= n * pct / 100 <= max_rank + tolerance
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = fetch(
        data_dir,
        """SELECT topic, coalesce(ts::DATE::VARCHAR, 'all'), count(*), count(DISTINCT rec_key)
           FROM topic_records WHERE rec_key IS NOT NULL GROUP BY topic, ROLLUP (ts::DATE)""",
    )
    result = rows_of(approx_distinct_keys(spark, data_dir))

    for estimated, exact in zip(sorted(result), sorted(exact_counts), strict=True):
        assert estimated[:3] == exact[:3]
        assert abs(estimated[3] - exact[3]) <= max(0.05 * exact[3], 2)


def predict_holdout_baseline(data_dir):
    """Return the actual context and the baseline prediction for each held-out (log_id, seq)."""
    transition_counts = defaultdict(Counter)
    holdout = {}
    for log_id, lines in read_logs(data_dir, "round_lines").items():
        rounds = [
            (seq, line)
            for seq, line in lines
            if re.fullmatch("[ABC] [XYZ]", line or "")
        ]
        for index, (seq, line) in enumerate(rounds):
            previous = rounds[index - 1][1] if index else None
            if index < len(rounds) - len(rounds) // 5:
                transition_counts[previous][line[0]] += 1
            else:
                holdout[log_id, seq] = (line[0], previous)
    return {
        key: (context, max("ABC", key=transition_counts[previous].__getitem__))
        for key, (context, previous) in holdout.items()
    }


def test_predictions_reach_baseline_accuracy_and_select_winning_action(
    spark, data_dir, tmp_path
):
    holdout = predict_holdout_baseline(data_dir)
    winning_actions_sql = "SELECT context, min(action_code) FROM score_rules WHERE outcome = 'win' GROUP BY 1"
    winning_actions = dict(fetch(data_dir, winning_actions_sql))
    result = predict_next_context(spark, data_dir, str(tmp_path)).collect()

    assert sorted(row[:3] for row in result) == sorted(
        (*key, labels[0]) for key, labels in holdout.items()
    )
    assert all(row.action_code == winning_actions.get(row.predicted) for row in result)
    accuracy = sum(row.context == row.predicted for row in result) / len(holdout)
    baseline_accuracy = sum(
        context == predicted for context, predicted in holdout.values()
    ) / len(holdout)
    assert accuracy >= baseline_accuracy - max(0.02, 1 / math.sqrt(len(holdout)))

    report = Outputs(spark, str(tmp_path)).table(
        "accuracy", "model double, baseline double"
    )
    assert rows_of(report.read()) == [pytest.approx((accuracy, baseline_accuracy))]


def test_predictions_have_no_target_leakage(spark, sample_dir):
    lines_df = read_table(spark, sample_dir, "round_lines")
    rules_df = read_table(spark, sample_dir, "score_rules")
    expected_df = predict_contexts(lines_df, rules_df).select(
        "log_id", "seq", "predicted"
    )

    overrides_df = expected_df.groupBy("log_id").agg(
        F.max("seq").alias("seq"), lit("C Z").alias("fake")
    )
    altered_df = lines_df.join(overrides_df, ["log_id", "seq"], "left")
    actual_df = predict_contexts(
        altered_df.withColumn("line", coalesce("fake", "line")), rules_df
    )
    assert_rows(actual_df.select(*expected_df.columns), rows_of(expected_df))
