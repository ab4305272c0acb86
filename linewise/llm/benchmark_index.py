"""Find and remove passages that match benchmark items in a batch of texts."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linewise.llm.arrays import (
    find_sorted,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from linewise.llm.batches import binary_array, byte_lengths, as_byte_buffer, list_array
from linewise.llm.suffix_automaton import SuffixAutomaton
from linewise.llm.words import ALPHANUMERIC_TABLE, Words

SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"
REPORT_TYPE = f"struct<n_words: bigint, n_hit: bigint, spans: {SPANS_TYPE}, item_ids: array<string>>"
SPAN_REMOVAL_TYPE = "struct<n_words: bigint, n_hit: bigint, text: string>"
_SPAN_REMOVAL_FIELDS = ("n_words", "n_hit", "text")


@dataclass(frozen=True)
class MatchThresholds:
    """A match must span at least ``words`` words or a ``coverage`` fraction of the item."""

    words: int = 10
    coverage: Fraction = Fraction(1)

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "the limits must be a positive length and a share of an item"
            )

    def window_sizes(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum match length, in words, for items of the given lengths."""
        coverage_lengths = -(
            -item_lengths * self.coverage.numerator // self.coverage.denominator
        )
        return np.minimum(coverage_lengths, self.words)


def _merge_spans(
    words: Words, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans within each text.

    Returns:
        The starts and sizes of the merged spans, and the number of spans per text.
    """
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + sizes)[order])
    text_indices = np.searchsorted(sizes_to_offsets(words.counts), starts, "right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    counts = np.bincount(text_indices[is_new_span], minlength=len(words.counts))
    return (
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)] - starts[is_new_span],
        counts,
    )


def _flatten_spans(words: Words, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten nullable per-text ``SPANS_TYPE`` values into batch-level word offsets and sizes."""
    starts, sizes = map(np.asarray, spans.flatten().flatten())
    base_offsets = np.repeat(
        sizes_to_offsets(words.counts)[:-1], spans.value_lengths().fill_null(0)
    )
    return base_offsets + starts, sizes


def _remove_spans(
    texts: pa.Array,
    words: Words,
    starts: np.ndarray,
    sizes: np.ndarray,
    counts: np.ndarray,
) -> pa.Array:
    """Remove each span, from the first byte of its first word to the last byte of its last word."""
    lengths = byte_lengths(texts)
    last_words = starts + sizes - 1
    byte_sizes = (
        words.starts[last_words] + words.sizes[last_words] - words.starts[starts]
    )
    shifts = np.repeat(sizes_to_offsets(lengths)[:-1] - words.text_starts, counts)
    data = np.delete(
        as_byte_buffer(texts), concat_ranges(words.starts[starts] + shifts, byte_sizes)
    )
    return binary_array(data, lengths - segment_sums(byte_sizes, counts)).cast(
        pa.string()
    )


def cut_listed(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given, possibly overlapping, spans and return a ``SPAN_REMOVAL_TYPE`` per text."""
    words = Words(texts, ALPHANUMERIC_TABLE)
    starts, sizes, counts = _merge_spans(words, *_flatten_spans(words, spans))
    cleaned_texts = _remove_spans(texts, words, starts, sizes, counts)
    return pa.StructArray.from_arrays(
        [words.counts, segment_sums(sizes, counts), cleaned_texts], _SPAN_REMOVAL_FIELDS
    )


class BenchmarkIndex:
    """Word-level suffix automaton over benchmark items, mapping windows (n-grams) to items."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, thresholds: MatchThresholds
    ) -> None:
        words = Words(texts, ALPHANUMERIC_TABLE)
        encoded = pc.dictionary_encode(words.spellings())
        word_ids = np.asarray(encoded.indices, np.int64)
        positions = concat_ranges(0, words.counts)
        items = np.split(word_ids, sizes_to_offsets(words.counts)[1:-1])
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(item.tolist() for item in items)
        self._neighbours = np.unique(
            (word_ids[:-1] << 32 | word_ids[1:])[positions[1:] > 0]
        )
        self._anchors = self._automaton.suffix_states(thresholds.words)
        self._item_ids = pc.unique(item_ids).sort()

        sizes = np.repeat(thresholds.window_sizes(words.counts), words.counts)
        ends = np.flatnonzero(positions + 1 >= sizes)
        self._sizes = np.unique(sizes)
        self._shortest_ending_in = np.full(len(self._vocabulary), thresholds.words)
        np.minimum.at(self._shortest_ending_in, word_ids[ends], sizes[ends])
        item_indices = np.repeat(
            np.asarray(pc.index_in(item_ids, self._item_ids)), words.counts
        )
        window_keys = self._window_keys(
            self._automaton.prefix_states[ends], sizes[ends]
        )
        self._windows, self._window_items = np.unique(
            [window_keys, item_indices[ends]], axis=1
        )

    def _window_keys(self, states: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Key the last ``sizes`` words of each match by their automaton state and length."""
        links = self._automaton.links
        depths = self._automaton.depths
        states = self._anchors[states]
        while (too_long := depths[links[states]] >= sizes).any():
            states = np.where(too_long, links[states], states)
        return states << 32 | sizes

    def _promising_runs(
        self, words: Words, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split at bigrams found in no item and return the runs long enough to contain a window."""
        in_vocab = np.flatnonzero(word_ids >= 0)
        bigrams = np.roll(word_ids, 1) << 32 | word_ids
        bigrams[sizes_to_offsets(words.counts)[:-1][words.counts > 0]] = -1
        run_starts = np.flatnonzero(
            find_sorted(self._neighbours, bigrams[in_vocab]) < 0
        )
        sizes = np.diff(run_starts, append=len(in_vocab))
        min_sizes = np.minimum.reduceat(
            self._shortest_ending_in[word_ids[in_vocab]], run_starts
        )
        return in_vocab[run_starts[sizes >= min_sizes]], sizes[sizes >= min_sizes]

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word offset, size and key of every occurrence of an indexed window."""
        vocab_indices = pc.index_in(words.spellings(), self._vocabulary).fill_null(-1)
        word_ids = np.asarray(vocab_indices, np.int64)
        candidate_runs = self._promising_runs(words, word_ids)
        states, lengths = self._automaton.longest_matches(word_ids, *candidate_runs)
        match_ends = np.flatnonzero(lengths)
        window_counts = np.searchsorted(self._sizes, lengths[match_ends], "right")
        ends = np.repeat(match_ends, window_counts)
        sizes = self._sizes[concat_ranges(0, window_counts)]
        keys = self._window_keys(states[ends], sizes)
        is_indexed = find_sorted(self._windows, keys) >= 0
        return (ends + 1 - sizes)[is_indexed], sizes[is_indexed], keys[is_indexed]

    def _items_of(self, words: Words, starts: np.ndarray, keys: np.ndarray) -> pa.Array:
        text_indices = (
            np.searchsorted(sizes_to_offsets(words.counts), starts, "right") - 1
        )
        text_indices, keys = np.unique([text_indices, keys], axis=1)
        lower_bounds = np.searchsorted(self._windows, keys)
        counts = np.searchsorted(self._windows, keys, "right") - lower_bounds
        item_indices = self._window_items[concat_ranges(lower_bounds, counts)]
        text_item_pairs = np.unique(
            np.repeat(text_indices, counts) << 32 | item_indices
        )
        sizes = np.bincount(text_item_pairs >> 32, minlength=len(words.counts))
        return list_array(self._item_ids.take(text_item_pairs & 0xFFFFFFFF), sizes)

    def report(self, texts: pa.Array, known_spans: pa.Array) -> pa.Array:
        """Return a ``REPORT_TYPE`` per text, merging new matches with ``known_spans``."""
        words = Words(texts, ALPHANUMERIC_TABLE)
        starts, sizes, keys = self._occurrences(words)
        item_ids = self._items_of(words, starts, keys)
        starts, sizes = np.hstack([(starts, sizes), _flatten_spans(words, known_spans)])
        starts, sizes, counts = _merge_spans(words, starts, sizes)
        relative_starts = starts - sizes_to_offsets(words.counts)[segment_ids(counts)]
        spans = list_array(
            pa.StructArray.from_arrays([relative_starts, sizes], ["start", "length"]),
            counts,
        )
        return pa.StructArray.from_arrays(
            [words.counts, segment_sums(sizes, counts), spans, item_ids],
            ["n_words", "n_hit", "spans", "item_ids"],
        )

    def cut(self, texts: pa.Array) -> pa.Array:
        """Remove matches and return a ``SPAN_REMOVAL_TYPE`` per text, with null text if unchanged.

        Removing a span makes the surrounding words adjacent, which can create new matches, so
        modified texts are rescanned until none remain.
        """
        words = Words(texts, ALPHANUMERIC_TABLE)
        word_counts = words.counts
        hit_counts = np.zeros_like(words.counts)
        active_rows = np.arange(len(texts))
        cleaned_texts = pa.nulls(len(texts), pa.string())
        while len(active_rows):
            starts, sizes, counts = _merge_spans(words, *self._occurrences(words)[:2])
            if not len(starts):
                break
            hit_counts[active_rows] += segment_sums(sizes, counts)
            active_rows = active_rows[counts > 0]
            texts = _remove_spans(texts, words, starts, sizes, counts).filter(
                counts > 0
            )
            cleaned_texts = pc.replace_with_mask(
                cleaned_texts, np.isin(np.arange(len(word_counts)), active_rows), texts
            )
            words = Words(texts, ALPHANUMERIC_TABLE)
        return pa.StructArray.from_arrays(
            [word_counts, hit_counts, cleaned_texts], _SPAN_REMOVAL_FIELDS
        )
