"""Test that every job expressible in SQL returns exactly the rows of its reference query."""

import pytest

from linewise.plans import (
    amounts,
    amounts_sql,
    packs,
    packs_sql,
    quality,
    quality_sql,
    ranges,
    ranges_sql,
    record_streams,
    record_streams_sql,
    records,
    records_sql,
    rounds,
    rounds_sql,
    shells,
    shells_sql,
    signals,
    signals_sql,
    web,
    web_sql,
    yards,
    yards_sql,
)
from tests.compare import assert_matches_sql

EXPECTED = {
    amounts.top_segments: amounts_sql.TOP_SEGMENTS_SQL,
    amounts.segment_by_delimiter: amounts_sql.SEGMENT_BY_DELIMITER_SQL,
    amounts.top_k: amounts_sql.TOP_K_SQL,
    amounts.top_segments_overall: amounts_sql.TOP_SEGMENTS_OVERALL_SQL,
    amounts.refresh_top_segments: amounts_sql.WEEKLY_TOP_SEGMENTS_SQL,
    amounts.stream_segments: amounts_sql.SEGMENT_TOTALS_SQL,
    amounts.stream_top_segments: amounts_sql.TOP_SEGMENTS_SQL,
    amounts.stream_reordered_top_segments: amounts_sql.RELEASED_TOP_SEGMENTS_SQL,
    amounts.stage_through: amounts_sql.SEGMENT_SUMMARY_SQL,
    rounds.rule_scores: rounds_sql.RULE_SCORES_SQL,
    rounds.rule_lookup: rounds_sql.RULE_LOOKUP_SQL,
    rounds.inverse_rule_lookup: rounds_sql.INVERSE_RULE_LOOKUP_SQL,
    rounds.stream_rule_scores: rounds_sql.RULE_SCORES_SQL,
    packs.shared_item_weights: packs_sql.SHARED_ITEM_WEIGHTS_SQL,
    packs.common_items: packs_sql.COMMON_ITEMS_SQL,
    packs.group_intersection: packs_sql.GROUP_INTERSECTION_SQL,
    packs.item_frequencies: packs_sql.ITEM_FREQUENCIES_SQL,
    packs.split_halves: packs_sql.LINE_HALVES_SQL,
    packs.map_values: packs_sql.ASSORTMENTS_SQL,
    packs.explode_items: packs_sql.DISTINCT_ITEMS_SQL,
    packs.explode_positions: packs_sql.ITEM_POSITIONS_SQL,
    packs.chunk_rows: packs_sql.LINE_SLOTS_SQL,
    packs.stream_shared_item_weights: packs_sql.SHARED_ITEM_WEIGHTS_SQL,
    ranges.interval_pair_counts: ranges_sql.INTERVAL_PAIR_COUNTS_SQL,
    ranges.label_results: ranges_sql.LABELLED_PAIR_COUNTS_SQL,
    ranges.split_fields: ranges_sql.RANGE_PAIRS_SQL,
    ranges.interval_join: ranges_sql.INTERVAL_JOIN_SQL,
    ranges.interval_conflicts: ranges_sql.INTERVAL_CONFLICTS_SQL,
    ranges.explode_range: ranges_sql.POINT_COVERAGE_SQL,
    ranges.merge_intervals: ranges_sql.MERGE_INTERVALS_SQL,
    ranges.stream_interval_pair_counts: ranges_sql.INTERVAL_PAIR_COUNTS_SQL,
    yards.classify_lines: yards_sql.CLASSIFY_LINES_SQL,
    yards.unpivot_fixed_width: yards_sql.DRAWING_CELLS_SQL,
    yards.ordered_collect: yards_sql.STARTING_STACKS_SQL,
    yards.ordered_tops: yards_sql.STARTING_TOPS_SQL,
    signals.first_distinct_run: signals_sql.FIRST_DISTINCT_RUN_SQL,
    signals.distinct_runs: signals_sql.DISTINCT_RUNS_SQL,
    signals.longest_distinct_run: signals_sql.LONGEST_DISTINCT_RUN_SQL,
    signals.assign_event_time: signals_sql.SYMBOL_EVENTS_SQL,
    signals.stream_first_distinct_run: signals_sql.FIRST_DISTINCT_RUN_SQL,
    shells.hierarchy_usage: shells_sql.HIERARCHY_USAGE_SQL,
    shells.resolve_paths: shells_sql.RESOLVE_PATHS_SQL,
    shells.format_path: shells_sql.ENTERED_PATHS_SQL,
    shells.hierarchy_rollup: shells_sql.HIERARCHY_ROLLUP_SQL,
    shells.smallest_above: shells_sql.SMALLEST_ABOVE_SQL,
    shells.largest_paths_overall: shells_sql.LARGEST_PATHS_SQL,
    shells.duplicate_directories: shells_sql.DUPLICATE_DIRECTORIES_SQL,
    shells.stream_hierarchy_rollup: shells_sql.HIERARCHY_ROLLUP_SQL,
    shells.stream_hierarchy_usage: shells_sql.HIERARCHY_USAGE_SQL,
    shells.keyed_processor: shells_sql.RELEASED_LINES_SQL,
    records.filter_rows: records_sql.DEBITS_SQL,
    records.rekey: records_sql.REKEYED_ITEMS_SQL,
    records.letter_weight: records_sql.LETTER_WEIGHT_SQL,
    records.route: records_sql.ROUTE_SQL,
    records.record_headers: records_sql.RECORD_HEADERS_SQL,
    records.json_list_columns: records_sql.JSON_LIST_COLUMNS_SQL,
    records.list_ops: records_sql.LIST_ENDS_SQL,
    records.keyed_sum: records_sql.KEY_TOTALS_SQL,
    records.keyed_count: records_sql.KEY_COUNTS_SQL,
    records.global_total: records_sql.GLOBAL_TOTAL_SQL,
    records.filtered_reaggregate: records_sql.SMALL_TOTAL_SQL,
    records.latest_per_key: records_sql.LATEST_PER_KEY_SQL,
    records.distinct_key_count: records_sql.DISTINCT_KEY_COUNT_SQL,
    records.running_min_filter: records_sql.RUNNING_MIN_SQL,
    records.ordered_fold: records_sql.FLOORED_BALANCE_SQL,
    records.containment_join: records_sql.CONTAINMENT_JOIN_SQL,
    records.time_band_join: records_sql.TIME_BAND_JOIN_SQL,
    records.multiway_band_join: records_sql.MULTIWAY_BAND_JOIN_SQL,
    records.sliding_time_reduce: records_sql.SLIDING_TIME_REDUCE_SQL,
    record_streams.read_records: record_streams_sql.DECODED_AMOUNTS_SQL,
    record_streams.write_records: record_streams_sql.DELIVERED_RECORDS_SQL,
    record_streams.merge_streams: record_streams_sql.MERGED_ITEMS_SQL,
    record_streams.stream_running_totals: records_sql.KEY_TOTALS_SQL,
    record_streams.stream_latest_per_key: record_streams_sql.LATEST_RECORDS_SQL,
    record_streams.stream_top_k: record_streams_sql.LARGEST_AMOUNTS_SQL,
    record_streams.stream_retracting_total: records_sql.SMALL_TOTAL_SQL,
    record_streams.stream_distinct_messages: record_streams_sql.FIRST_DELIVERIES_SQL,
    record_streams.stream_time_band_join: records_sql.TIME_BAND_JOIN_SQL,
    record_streams.stream_multiway_band_join: records_sql.MULTIWAY_BAND_JOIN_SQL,
    record_streams.stream_sliding_reduce: record_streams_sql.RECENT_VALUES_SQL,
    record_streams.stream_drop_late: record_streams_sql.LATE_COUNTS_SQL,
    record_streams.stream_running_min_filter: records_sql.RUNNING_MIN_SQL,
    record_streams.stream_containment_join: records_sql.CONTAINMENT_JOIN_SQL,
    web.top_activity_segments: web_sql.TOP_ACTIVITY_SEGMENTS_SQL,
    web.first_distinct_event_run: web_sql.FIRST_DISTINCT_EVENT_RUN_SQL,
    web.activity_span_overlap: web_sql.ACTIVITY_SPAN_OVERLAP_SQL,
    web.url_hierarchy_rollup: web_sql.URL_HIERARCHY_ROLLUP_SQL,
    quality.audit_log_order: quality_sql.AUDIT_LOG_ORDER_SQL,
    quality.skip_malformed: quality_sql.QUARANTINE_SQL,
    quality.observe_rows: quality_sql.LINE_METRICS_SQL,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, EXPECTED[job])
