"""Closed integer intervals, compared by their endpoints so cost is independent of length."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, when


@dataclass(frozen=True, eq=False)
class Interval:
    """The integers from ``lo`` to ``hi`` inclusive; empty if ``lo > hi``."""

    lo: Column
    hi: Column

    @classmethod
    def named(cls, prefix: str) -> Self:
        """Build an interval from the columns ``<prefix>_lo`` and ``<prefix>_hi``."""
        return cls(col(f"{prefix}_lo"), col(f"{prefix}_hi"))

    @property
    def is_filled(self) -> Column:
        """Whether the interval is non-empty."""
        return self.lo <= self.hi

    @property
    def length(self) -> Column:
        """The number of integers in the interval, as a BIGINT."""
        return when(self.is_filled, self.hi.cast("long") - self.lo + 1).otherwise(0)

    def overlap_length(self, other: Self) -> Column:
        """Return the length of the intersection of the two intervals."""
        intersection = Interval(greatest(self.lo, other.lo), least(self.hi, other.hi))
        return when(self.is_filled & other.is_filled, intersection.length).otherwise(0)

    def overlaps(self, other: Self) -> Column:
        """Return whether the intervals overlap; a shared endpoint counts."""
        return self.overlap_length(other) > 0

    def contains(self, other: Self) -> Column:
        """Return whether ``other`` is non-empty and fully contained in this interval."""
        return other.is_filled & (self.lo <= other.lo) & (other.hi <= self.hi)

    def nests_with(self, other: Self) -> Column:
        """Return whether either interval contains the other."""
        return self.contains(other) | other.contains(self)
