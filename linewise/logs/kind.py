"""What all kinds of line log have in common."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linewise.functions.text import first_matching_name
from linewise.operators.blocks import Ordering
from linewise.operators.keyed import label_results

LOG_KEY = ["log_id"]
LINE_KEY = ["log_id", "seq"]
LINE_ORDERING = Ordering(LOG_KEY, "seq")


@dataclass(frozen=True)
class LogKind:
    """One kind of log.

    Attributes:
        name: Names the kind's table and its folder of text files.
        number: Appears in the labels of its answers.
        answers: Picks the two answers from a row of the kind's summary.
        rejection: Gives the reason why a line is unusable, or null. Kinds that simply pass over
            lines they do not know have none.
        has_row_per_log: Whether the summary has exactly one row for every log analysed.
    """

    name: str
    number: int
    answers: Callable[[], list[Column]]
    rejection: Callable[[Column], Column] | None = None
    has_row_per_log: bool = True

    @property
    def table(self) -> str:
        """The name of the table that holds lines of this kind."""
        return f"{self.name}_lines"

    @property
    def labels(self) -> list[str]:
        """The labels of the two answers."""
        return [f"day{self.number}part{part}" for part in (1, 2)]

    def label(self, summary: DataFrame) -> DataFrame:
        """Turn the kind's summary into ``log_id, label, answer`` rows; a null withdraws."""
        return label_results(
            summary, LOG_KEY, dict(zip(self.labels, self.answers(), strict=True))
        )

    def revise(self, logs: DataFrame, summary: DataFrame) -> DataFrame:
        """Like ``label``, but withdraw the answers of those ``logs`` that the summary lacks."""
        if self.has_row_per_log:
            return self.label(summary)
        rows = summary.unionByName(logs.select(*LOG_KEY), allowMissingColumns=True)
        pairs = zip(self.answers(), self.labels, strict=True)
        answers = rows.groupBy(*LOG_KEY).agg(
            *[F.max(answer).alias(label) for answer, label in pairs]
        )
        return label_results(
            answers, LOG_KEY, {label: col(label) for label in self.labels}
        )

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the unusable lines, copies included, as ``kind, log_id, seq, line, reason``."""
        reason = self.rejection(col("line")).alias("reason")
        checked = lines.select(lit(self.name).alias("kind"), *LINE_KEY, "line", reason)
        return checked.filter(col("reason").isNotNull())


def columns(*names: str) -> Callable[[], list[Column]]:
    """Name answer columns before there is a session to build them in."""
    return lambda: [col(name) for name in names]


def rejection_reason(
    line: Column, is_well_formed: Column, overflows: Column | bool
) -> Column:
    """Give ``null``, ``format`` or ``overflow`` for an unusable line, and no value otherwise."""
    return first_matching_name(
        {"null": line.isNull(), "format": ~is_well_formed, "overflow": lit(overflows)}
    )
