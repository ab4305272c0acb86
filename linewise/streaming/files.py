"""Streaming analysis of text files as they arrive in a folder."""

from datetime import timedelta

from pyspark.sql import DataFrame

from linewise.logs.analysis import analyse_all, make_file_reporter
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.session import cached
from linewise.sinks.tables import KeyedTable
from linewise.sources.text_files import (
    SMALL_FILE_SETTINGS,
    number_lines,
    watch_text_files,
)
from linewise.streaming.job import StreamJob

_LISTING_INTERVAL = timedelta(minutes=1)


def watch_folder(
    job: StreamJob, folder: str, rules: DataFrame, parameters: Parameters = DEFAULTS
) -> KeyedTable:
    """Analyse each new file according to its log kind and update the shared answers table.

    Each file is a complete log, so the only state needed is Spark's record of processed files.
    """

    def analyse_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            analyse_all(number_lines(batch, folder), rules, job.outputs, parameters)

    job.tune_sources(SMALL_FILE_SETTINGS)
    job.for_each_batch("text_files", watch_text_files(job.spark, folder), analyse_batch)
    job.every(
        "unread_files", _LISTING_INTERVAL, make_file_reporter(folder, job.outputs)
    )
    return job.outputs.answers
