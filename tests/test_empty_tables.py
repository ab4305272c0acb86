"""Check that every job runs on empty input tables."""

import pytest

from linewise.plans.catalog import JOBS

EMPTY_INPUT_ROW_COUNTS = {
    "global_total": 1,
    "filtered_reaggregate": 1,
    "stream_retracting_total": 1,
    "observe_rows": 7,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
