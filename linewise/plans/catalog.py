"""Registry of all prebuilt jobs, keyed by name."""

import inspect

from linewise.plans import (
    amounts,
    feeds,
    packs,
    quality,
    ranges,
    record_streams,
    records,
    rounds,
    shells,
    signals,
    web,
    yards,
)

_LOG_MODULES = (amounts, rounds, packs, ranges, yards, signals, shells, quality, feeds)

JOBS = {
    name: job
    for module in (*_LOG_MODULES, records, record_streams, web)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
