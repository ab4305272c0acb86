"""Token id encoding with the ``tokenizers`` library, called once per distinct piece."""

import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.models import BPE

from linewise.llm.arrays import segment_sums
from linewise.llm.batches import byte_lengths, as_byte_buffer
from linewise.llm.splitter import PreTokenizer
from linewise.llm.vocabulary import BYTE_TO_UNICODE, Vocabulary

#: Token ids are stored contiguously as little-endian unsigned 32-bit integers.
ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 24 << 20


class _PieceIdCache:
    """Size-bounded cache from pieces to packed token ids, backed by flat arrays."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._model = BPE(vocabulary.ids, vocabulary.merges, cache_capacity=0)
        self._added = vocabulary.added
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def _tokenize(self, piece: bytes) -> bytes:
        if piece in self._added:
            return self._added[piece].to_bytes(ID_DTYPE.itemsize, "little")
        tokens = self._model.tokenize(
            piece.decode("latin-1").translate(BYTE_TO_UNICODE)
        )
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct pieces, tokenizing only the cache misses."""
        input_indices = pc.index_in(self._pieces, distinct_pieces)
        slots = np.full(len(distinct_pieces), -1)
        slots[np.asarray(input_indices.drop_null())] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = distinct_pieces.filter(slots < 0)
        slots[slots < 0] = len(self._pieces) + np.arange(len(misses))
        new_ids = pa.array(
            [self._tokenize(piece) for piece in np.asarray(misses)], self._ids.type
        )
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        packed_ids = self._ids.take(slots)
        if self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._pieces, self._ids = distinct_pieces, packed_ids
        pa.default_memory_pool().release_unused()
        return packed_ids


class TokenEncoder:
    """Encodes texts as token ids. The BPE model is loaded on first use."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    @cached_property
    def _steps(self) -> tuple[PreTokenizer, _PieceIdCache]:
        return PreTokenizer(self._vocabulary.added), _PieceIdCache(self._vocabulary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without BOS/EOS, and the token count per text."""
        pre_tokenizer, id_cache = self._steps
        pieces, piece_counts = pre_tokenizer.split(texts)
        encoded = pc.dictionary_encode(pieces)
        ids = id_cache.look_up(encoded.dictionary).take(encoded.indices)
        token_counts = (
            segment_sums(byte_lengths(ids), piece_counts) // ID_DTYPE.itemsize
        )
        return as_byte_buffer(ids).view(ID_DTYPE), token_counts
