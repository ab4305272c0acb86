"""Helpers for appending lines to a streaming job's source and polling for asynchronous results."""

import time
from collections.abc import Callable
from datetime import datetime

from linewise.sinks.tables import AppendTable

BASE_TIME = datetime(2024, 2, 1, 12)


def append_lines(
    feed: AppendTable, first_seq: int, *texts: str | None, log_id: str = "log"
) -> None:
    """Append consecutive lines of one log."""
    rows = [
        (log_id, seq, text, BASE_TIME)
        for seq, text in enumerate(texts, start=first_seq)
    ]
    feed.append(feed.spark.createDataFrame(rows, feed.schema))


def wait_until(condition: Callable[[], bool], timeout_seconds: float = 120) -> None:
    """Poll until the condition is true, and fail if the timeout expires first."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)
