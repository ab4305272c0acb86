"""Running totals over a streaming aggregate whose rows are updated.

Spark does not propagate retractions between streaming aggregates. Instead, one query writes each
batch's additions and retractions to a staging table, and a second query sums those deltas.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from linewise.streaming.job import StreamJob


class AdditiveMetrics:
    """A staging table of deltas in which every non-key column is an additive metric."""

    def __init__(
        self, job: StreamJob, name: str, schema: str | StructType, keys: Sequence[str]
    ) -> None:
        self._table = job.outputs.table(name, schema)
        self._keys = keys
        self._numbers = [
            column for column in self._table.schema.names if column not in keys
        ]

    def add(
        self, rows: DataFrame, batch_id: int, less: DataFrame | None = None
    ) -> None:
        """Append a batch's rows, retracting the rows in ``less`` by negating their metrics."""
        if less is not None:
            negated = {name: -col(name) for name in self._numbers}
            rows = rows.unionByName(less.withColumns(negated))
        self._table.append_batch(rows, batch_id)

    def totals(self) -> DataFrame:
        """Return an update-mode stream of the metric totals per key."""
        sums = [F.sum(name).alias(name) for name in self._numbers]
        return self._table.stream().groupBy(*self._keys).agg(*sums)
