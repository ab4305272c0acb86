"""Vectorized word tokenization and hashing for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linewise.llm.arrays import (
    GOLDEN_GAMMA,
    split_spans,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from linewise.llm.batches import binary_array, byte_lengths, as_byte_buffer

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


#: Words are delimited by ASCII whitespace.
NON_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)
#: A Java regex that matches texts containing at least one alphanumeric word.
HAS_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]"


def read_bytes(data: bytes, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Read up to eight bytes at each start offset as one little-endian integer."""
    strided_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    return strided_view[starts] & _LOW_BYTE_MASKS[sizes]


class Words:
    """A batch of texts tokenized into words, in input order.

    Attributes:
        counts: Number of words in each text.
        starts: Byte offset of each word in the concatenated text buffer.
        sizes: Length of each word in bytes.
        text_starts: Byte offset of each text in the same buffer.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        """Tokenize non-null texts using ``NON_WHITESPACE_TABLE`` or ``ALPHANUMERIC_TABLE``."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        padded = pc.binary_join_element_wise(texts, empty, space)
        self._data = as_byte_buffer(padded).tobytes().translate(translation_table)
        self._inside = np.frombuffer(self._data, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        text_offsets = sizes_to_offsets(byte_lengths(padded))
        self.starts = word_boundaries[0::2].copy()
        self.sizes = word_boundaries[1::2] - self.starts
        self.counts = np.diff(np.searchsorted(self.starts, text_offsets))
        self.text_starts = text_offsets[:-1]

    def spellings(self) -> pa.Array:
        """Return each word as a binary value."""
        return binary_array(self._data.translate(None, b" "), self.sizes)

    def joined(self) -> pa.Array:
        """Return each text as a binary value in which every word is followed by one space."""
        keep_mask = self._inside.copy()
        keep_mask[self.starts + self.sizes] = True
        data = np.frombuffer(self._data, np.uint8)[keep_mask]
        return binary_array(data, segment_sums(self.sizes + 1, self.counts))

    def slices(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the words into slices of at most eight bytes.

        Returns:
            The slices as integers, their sizes in bytes, and the slice count per word.
        """
        starts, sizes, counts = split_spans(self.starts, self.sizes, 8)
        return read_bytes(self._data, starts, sizes), sizes, counts

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        values, sizes, counts = self.slices()
        end_offsets = (8 * concat_ranges(0, counts) + sizes).view(np.uint64)
        prefix_sums = np.cumsum(mix64(values + end_offsets * GOLDEN_GAMMA))
        return np.diff(
            prefix_sums[sizes_to_offsets(counts)[1:] - 1], prepend=np.uint64(0)
        )
