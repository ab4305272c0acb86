"""SetSketch: a compact, mergeable sketch for estimating the Jaccard similarity of two sets.

Every element draws an exponential random variable for each register. A register stores the minimum
draw, quantized on a log scale with a base just above one. Similar sets match on many registers, and
the sketch of a union is the register-wise maximum. See Ertl, "SetSketch: Filling the Gap between
MinHash and HyperLogLog", VLDB 2021.
"""

import math

import numpy as np

from linewise.llm.arrays import GOLDEN_GAMMA, mix64, segment_ids

_BASE = 1.001
_RATE = 20
_TOP_LEVEL = np.iinfo(np.uint16).max


def sketch_sets(
    elements: np.ndarray, sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Return one row of 16-bit registers per set; an empty set's registers are all zero.

    Each element generates ascending points with exponential spacings, each assigned to a random
    register. An element stops early once it can no longer lower any of its set's minima.

    Args:
        elements: The 64-bit element hashes of all sets, concatenated in set order.
        sizes: Number of elements in each set.
        n_registers: Number of registers per sketch.
    """
    minima = np.full((len(sizes), n_registers), np.inf)
    set_ids = segment_ids(sizes)
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        # All sets use the same step schedule, so an element's points are independent of the batch.
        steps = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
        bits = mix64(elements + steps[:, None] * GOLDEN_GAMMA)
        uniform = ((bits >> 24).view(np.int64) + 0.5) / (1 << 40)
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        register_ids = (bits & 0xFFFFFF).view(np.int64) * n_registers >> 24
        np.minimum.at(
            minima.ravel(),
            (set_ids * n_registers + register_ids).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_drawn += len(steps)
    levels = 1 - np.log(minima / (_RATE * n_registers)) / math.log(_BASE)
    return np.clip(levels, 0, _TOP_LEVEL).astype(np.uint16)


def merge_sketches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of each pair of sets."""
    return np.maximum(first, second)


def estimate_similarity(
    first: np.ndarray,
    second: np.ndarray,
    first_sizes: np.ndarray,
    second_sizes: np.ndarray,
) -> np.ndarray:
    """Return the maximum likelihood Jaccard estimate for each pair of non-empty sets of known size.

    Let u and v be each set's fraction of their summed sizes, and J their similarity. A register of
    the first is higher with probability u - vJ, lower with v - uJ, and otherwise equal. This is
    exact as the base approaches one, and within 0.1% for the base used here. The likelihood of the
    three counts is maximized at the smaller root of a quadratic.
    """
    n_registers = first.shape[1]
    n_higher = np.count_nonzero(first > second, axis=1)
    n_lower = np.count_nonzero(first < second, axis=1)
    u = first_sizes / (first_sizes + second_sizes)
    v = 1 - u
    first_term = u * u * (n_registers - n_higher)
    second_term = v * v * (n_registers - n_lower)
    sqrt_discriminant = np.sqrt(
        (first_term - second_term) ** 2 + 4 * n_higher * n_lower * (u * v) ** 2
    )
    return (first_term + second_term - sqrt_discriminant) / (2 * n_registers * u * v)
