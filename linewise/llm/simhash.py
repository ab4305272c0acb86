"""Wide SimHash fingerprints of texts and their segments, with edit distance to verify matches."""

import math
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from linewise.llm.arrays import (
    GOLDEN_GAMMA,
    split_spans,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from linewise.llm.words import Words

#: Minimum total weight for one side of a split to determine its bits alone. Unrelated texts often
#: share features with a smaller total weight.
QUORUM = 10

_WEIGHT_BITS = 2
_FEATURE_BITS = 40

# Votes are summed in counters packed into 64-bit words (SWAR). Weights are at most three, so the
# sum over a panel (5 features) fits in four bits, and the sum over a tally (17 panels) in eight.
_FEATURES_PER_PANEL, _PANELS_PER_TALLY = 5, 17
_EVERY_FOURTH_BIT_MASK = np.uint64(0x1111111111111111)
_LOW_NIBBLES_MASK = np.uint64(0x0F0F0F0F0F0F0F0F)

# Word slices on each side that determine a boundary; a segment has about twice as many.
_BOUNDARY_RADIUS = 16

_ANCHOR_LENGTH = 12
_MAX_ANCHOR_ATTEMPTS = 16

_BIGRAM_BINS = 512


def _extract_features(
    values: np.ndarray, sizes: np.ndarray, n_slices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features and the feature count per text.

    A feature packs a word slice's hash into the high bits and its weight into the low bits. Short
    words get lower weights because unrelated texts tend to share them.
    """
    text_ids = segment_ids(n_slices).view(np.uint64)
    hashes = mix64(values) >> (64 - _FEATURE_BITS + _WEIGHT_BITS)
    weights = np.clip(sizes // 2, 1, 3).view(np.uint64)
    entries = np.sort(text_ids << _FEATURE_BITS | hashes << _WEIGHT_BITS | weights)
    entries = entries[run_start_mask(entries)]
    counts = np.bincount(
        (entries >> _FEATURE_BITS).view(np.int64), minlength=len(n_slices)
    )
    return entries & ((1 << _FEATURE_BITS) - 1), counts


def _tally_votes(
    panels: np.ndarray, starts: np.ndarray, n_splits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the weighted bit votes over each run of panels; ``panels`` has one column per panel.

    Returns:
        The weight voting for a set bit, of shape (run, split, side, bit), and the total weight, of
        shape (run, split, side).
    """
    weights = panels & ((1 << _WEIGHT_BITS) - 1)
    random_bits = panels
    lanes, total_weights = [], []
    for split in range(n_splits):
        random_bits = (
            random_bits >> 2 if split % 2 else mix64(random_bits + GOLDEN_GAMMA)
        )
        vote_masks = (
            random_bits & _EVERY_FOURTH_BIT_MASK,
            random_bits >> 1 & _EVERY_FOURTH_BIT_MASK,
        )
        odd_weights = weights * (
            np.bitwise_count(panels & (split + 1) << _WEIGHT_BITS) & 1
        )
        for side_weights in (weights - odd_weights, odd_weights):
            total_weights.append(np.add.reduceat(side_weights.sum(axis=0), starts))
            for vote_mask in vote_masks:
                votes = (vote_mask * side_weights).sum(axis=0)
                nibbles = votes & _LOW_NIBBLES_MASK, votes >> 4 & _LOW_NIBBLES_MASK
                lanes += [np.add.reduceat(nibble, starts) for nibble in nibbles]
    bit_weights = (
        np.column_stack(lanes).view(np.uint8).reshape(len(starts), n_splits, 2, -1)
    )
    return bit_weights, np.column_stack(total_weights).astype(np.uint8).reshape(
        len(starts), n_splits, 2
    )


def _majority_bits(
    bit_weights: np.ndarray, total_weights: np.ndarray, min_weight: int
) -> np.ndarray:
    """Set each side's bits by weighted majority, using both sides if it is below ``min_weight``."""
    majority = bit_weights > total_weights[..., None] // 2
    text, split, side = np.nonzero(total_weights < min_weight)
    combined_weights = bit_weights[text, split, 0] + bit_weights[text, split, 1]
    majority[text, split, side] = (
        combined_weights > total_weights[text, split].sum(axis=1, keepdims=True) // 2
    )
    return majority


def compute_simhashes(
    words: Words, n_bits: int, min_weight: int = QUORUM
) -> np.ndarray:
    """Return a fingerprint of ``n_bits / 8`` bytes per text; ``n_bits`` must be a multiple of 64.

    Each bit is the weighted majority of the features' pseudorandom votes. The fraction of bits that
    differ between two texts is then about the angle between their feature vectors divided by pi.

    Votes are sparse so that the differing bits cluster. For the n-th 64-bit block, features are
    split by the parity of their hash masked with n, and each side determines 32 bits. Any three
    features fall on the same side in one of the first seven splits, so changing them leaves the
    other side's bits unchanged, provided that side's total weight is at least ``min_weight``.
    """
    values, sizes, slices_per_word = words.slices()
    return _simhash_features(
        *_extract_features(values, sizes, segment_sums(slices_per_word, words.counts)),
        n_bits,
        min_weight,
    )


def _segment_sizes(values: np.ndarray) -> np.ndarray:
    """Return the segment sizes from content-defined chunking of one text's word slices.

    Boundaries fall where the hash of three consecutive slices is a local minimum, so an edit only
    moves nearby boundaries. A repetitive span stays in one segment.
    """
    hashes = mix64(mix64(mix64(values[:-2]) + values[1:-1]) + values[2:])
    if len(hashes) <= 2 * _BOUNDARY_RADIUS:
        return np.array([len(values)])
    window_minima = sliding_window_view(hashes, 2 * _BOUNDARY_RADIUS + 1).min(axis=1)
    boundaries = (
        np.flatnonzero(hashes[_BOUNDARY_RADIUS:-_BOUNDARY_RADIUS] == window_minima)
        + _BOUNDARY_RADIUS
    )
    boundaries = boundaries[
        run_start_mask(hashes[boundaries])
        | run_start_mask(hashes[boundaries][::-1])[::-1]
    ]
    return np.diff(boundaries, prepend=0, append=len(values))


def compute_segment_simhashes(
    words: Words, n_bits: int, min_weight: int = QUORUM
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint of every segment (see ``compute_simhashes``) and the count per text."""
    if not len(words.counts):
        return np.empty((0, n_bits // 8), np.uint8), words.counts
    values, sizes, slices_per_word = words.slices()
    texts = np.split(
        values, sizes_to_offsets(segment_sums(slices_per_word, words.counts))[1:-1]
    )
    segment_sizes = [_segment_sizes(text) for text in texts]
    fingerprints = _simhash_features(
        *_extract_features(values, sizes, np.concatenate(segment_sizes)),
        n_bits,
        min_weight,
    )
    return fingerprints, np.array(
        [len(text_segments) for text_segments in segment_sizes]
    )


def _simhash_features(
    features: np.ndarray, counts: np.ndarray, n_bits: int, min_weight: int
) -> np.ndarray:
    """Compute each text's bit-packed SimHash fingerprint from its features."""
    n_panels = counts // _FEATURES_PER_PANEL + 1
    offsets = sizes_to_offsets(n_panels)
    panels = np.zeros((offsets[-1], _FEATURES_PER_PANEL), np.uint64)
    panels.ravel()[concat_ranges(offsets[:-1] * _FEATURES_PER_PANEL, counts)] = features
    starts, _, n_tallies = split_spans(offsets[:-1], n_panels, _PANELS_PER_TALLY)
    tallies = _tally_votes(panels.T.copy(), starts, n_bits // 64)

    # Most texts have a single tally, which fits in uint8; only longer texts need uint32 sums.
    first_tallies = sizes_to_offsets(n_tallies)[:-1]
    is_long = n_tallies > 1
    majority = _majority_bits(
        *(weights[first_tallies] for weights in tallies), min_weight
    )
    long_tally_mask = np.repeat(is_long, n_tallies)
    sums = (
        segment_sums(weights[long_tally_mask], n_tallies[is_long], np.uint32)
        for weights in tallies
    )
    majority[is_long] = _majority_bits(*sums, min_weight)
    return np.packbits(majority.reshape(len(counts), n_bits), axis=1)


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    """Remove the common prefix and suffix from two texts."""
    for _ in range(2):
        prefix_length = len(commonprefix([first, second]))
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return first, second


def edit_distance(first: str, second: str) -> int:
    """Return the Levenshtein distance between two texts.

    Uses Myers' bit-parallel algorithm after stripping the common prefix and suffix.
    """
    first, second = _strip_common_affixes(first, second)
    if len(first) > len(second):
        first, second = second, first
    char_masks: dict[str, int] = {}
    for position, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(first)) - 1
    vert_pos, vert_neg = full_mask, 0
    for character in second:
        matches = char_masks.get(character, 0) | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
        horiz_pos = (vert_neg | full_mask ^ (diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | full_mask ^ (diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(second) + vert_pos.bit_count() - vert_neg.bit_count()


def _edit_distance_upper_bound(first: str, second: str) -> int:
    """Return an upper bound on edit distance by recursively splitting at common substrings."""
    if first == second:
        return 0
    max_shift = abs(len(first) - len(second)) + math.isqrt(len(first))
    anchor_starts = range(len(first) // 2, len(first) - _ANCHOR_LENGTH, _ANCHOR_LENGTH)
    for start in anchor_starts[:_MAX_ANCHOR_ATTEMPTS]:
        if (
            match_start := second.find(
                first[start : start + _ANCHOR_LENGTH], max(start - max_shift, 0)
            )
        ) >= 0:
            prefix_bound = _edit_distance_upper_bound(
                first[:start], second[:match_start]
            )
            return prefix_bound + _edit_distance_upper_bound(
                first[start:], second[match_start:]
            )
    return max(map(len, _strip_common_affixes(first, second)))


def bigram_counts(texts: list[str]) -> np.ndarray:
    """Return a histogram of hashed character bigrams for each text."""
    counts = np.zeros((len(texts), _BIGRAM_BINS), np.int32)
    for row, text in zip(counts, texts, strict=True):
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        bins = mix64(code_points[:-1] << 32 | code_points[1:]) % _BIGRAM_BINS
        row[:] = np.bincount(bins.view(np.int64), minlength=_BIGRAM_BINS)
    return counts


def edit_distance_lower_bound(
    counts: np.ndarray, other_counts: np.ndarray
) -> np.ndarray:
    """Return a lower bound on edit distance: each edit removes and adds at most two bigrams."""
    return np.abs(counts - other_counts).sum(axis=-1) // 4


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Check that edit distance is at most ``max_edits``; roughly linear time for near duplicates."""
    if _edit_distance_upper_bound(first, second) <= max_edits:
        return True
    # Check prefixes first: trimming the same number of characters from the end of both texts never
    # increases the distance, and unrelated texts exceed the limit early.
    trim_length = min(len(first), len(second)) - 3 * max_edits // 2
    if (
        trim_length > 0
        and edit_distance(first[:-trim_length], second[:-trim_length]) > max_edits
    ):
        return False
    return edit_distance(first, second) <= max_edits
