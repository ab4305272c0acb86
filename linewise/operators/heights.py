"""Track LIFO stack heights through transfer logs, for many sites in parallel.

A transfer is capped at the height of its source stack, so its effective quantity depends on all
earlier transfers. This pass is therefore sequential within a site. It reads no items: a task holds
one site's heights and one block of transfers at a time, and does a few additions per transfer.

*Transfers* have the columns of an ``Ordering``, a ``quantity``, a ``source`` and a ``target``.
Unknown locations are treated as empty, and duplicate transfers are applied once.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from linewise.operators.blocks import BLOCK, ROWS, Ordering, pack_blocks
from linewise.operators.folds import scan_in_order

HEIGHTS_TYPE = "array<struct<location:int,height:int>>"


class HeightTrackingResult(NamedTuple):
    """The outputs of ``track_heights``, each evaluated lazily.

    Attributes:
        heights: Each site's nonzero ``heights`` after all transfers, sorted by location.
        shortfalls: The transfers whose ``source`` had fewer items ``available`` than ``requested``.
        moves: Each block's effective ``moves``, serialized for ``unpack_moves``.
    """

    heights: DataFrame
    shortfalls: DataFrame
    moves: DataFrame


def unpack_moves(moves: bytes) -> list[list[int]]:
    """Decode a block's moves as (quantity, source, target), already capped at the source height."""
    return np.frombuffer(moves, "<i4").reshape(-1, 3).tolist()


def _scan_heights(records: Iterator[tuple]) -> Iterator[tuple]:
    as_of, initial_heights, _, _ = next(records)
    if as_of is None:
        return
    heights = defaultdict(int, initial_heights)
    for _, _, block, transfers in records:
        moves = []
        for position, quantity, source, target in zip(*transfers, strict=True):
            if position > as_of:
                if quantity > heights[source]:
                    yield None, (
                        position,
                        source,
                        quantity,
                        heights[source],
                    ), None, None
                    quantity = heights[source]
                heights[source] -= quantity
                heights[target] += quantity
                moves += quantity, source, target
        yield None, None, block, np.array(moves, "<i4").tobytes()
    yield sorted(entry for entry in heights.items() if entry[1]), None, None, None


def track_heights(
    sites: DataFrame, transfers: DataFrame, ordering: Ordering
) -> HeightTrackingResult:
    """Update each site's ``heights`` with the transfers after its ``as_of`` log position.

    Sites with a null ``as_of`` and transfers for sites missing from ``sites`` are skipped.
    """
    fields = [ordering.order, "quantity", "source", "target"]
    valid_transfers = transfers.filter(col("source") != col("target")).select(
        *ordering.keys, *fields
    )
    field_arrays = array(*[col(ROWS)[name].cast("array<bigint>") for name in fields])
    blocks = pack_blocks(valid_transfers, ordering).select(
        *ordering.block_keys, field_arrays.alias("transfers")
    )
    # The site row has a null block number, so it sorts first.
    results = scan_in_order(
        sites.select(*ordering.keys, "as_of", "heights").unionByName(
            blocks, allowMissingColumns=True
        ),
        ordering.keys,
        order=BLOCK,
        values=["as_of", "heights", BLOCK, "transfers"],
        scan=_scan_heights,
        schema=(
            f"heights {HEIGHTS_TYPE}, "
            f"shortfall struct<{ordering.order}:bigint,source:int,requested:int,available:int>, "
            f"{BLOCK} bigint, moves binary"
        ),
    )
    return HeightTrackingResult(
        results.dropna(subset="heights").select(*ordering.keys, "heights"),
        results.dropna(subset="shortfall").select(*ordering.keys, "shortfall.*"),
        results.dropna(subset="moves").select(*ordering.block_keys, "moves"),
    )
