"""Configurable parameters for the seven log analyses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Parameters:
    """Analysis parameters. Do not change them when resuming from an existing output folder.

    Attributes:
        top_counts: Number of largest segments summed for each of an amount log's two answers.
        run_lengths: Length of the run of distinct symbols for each of a signal log's two answers.
        small_limit: Exclusive upper bound on the total size of a small directory.
        disk_size: Capacity of the disk that a shell log describes.
        space_needed: Free space required after deleting a directory.
    """

    top_counts: tuple[int, int] = (1, 3)
    run_lengths: tuple[int, int] = (4, 14)
    small_limit: int = 100_000
    disk_size: int = 70_000_000
    space_needed: int = 30_000_000

    def __post_init__(self) -> None:
        for pair in (self.top_counts, self.run_lengths):
            if len(pair) != 2 or min(pair) < 1:
                raise ValueError(f"expected two positive numbers, not {pair}")

    @property
    def used_space_limit(self) -> int:
        """The total size that the root directory must stay below."""
        return self.disk_size - self.space_needed


DEFAULTS = Parameters()
