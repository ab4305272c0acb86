"""Byte-pair encoding (BPE) as a deterministic transducer whose transitions emit token counts.

A token sequence is a valid BPE output if and only if every adjacent pair is unchanged when encoded
on its own. The last token of a prefix can therefore be derived from the last tokens of shorter
prefixes, and only prefixes where an incomplete token may start need to be tracked. A state stores
these as *threads*: the trie node for the bytes read since the prefix, the prefix's last token, and
its token count relative to the minimum across threads. Each transition emits the increase in that
minimum, and the remainder is emitted at the end of a piece.

The state space is finite but too large to enumerate, so transitions are compiled on first use.
"""

from array import array

import numpy as np
import pyarrow as pa

from linewise.llm.arrays import GOLDEN_GAMMA, split_spans, sizes_to_offsets
from linewise.llm.batches import byte_lengths, as_byte_buffer
from linewise.llm.vocabulary import BYTE_TO_UNICODE

_START = _ROOT = 0
_NO_TOKEN = _ABSENT = -1
_LOW_32_BITS_MASK = 0xFFFFFFFF
# Prime, so that chunks of periodic text start at every offset within its repeating tokens.
_CHUNK_SIZE = 31


class _MergeTrie:
    """A BPE vocabulary with token ids in merge order, and a trie over the tokens' bytes."""

    def __init__(self, merges: list[tuple[str, str]]) -> None:
        token_ids = {char: byte for byte, char in enumerate(BYTE_TO_UNICODE)}
        self._halves: list[tuple[int, int] | None] = [None] * 256
        for left, right in merges:
            if (
                left + right in token_ids
                or left not in token_ids
                or right not in token_ids
            ):
                raise ValueError(
                    "every merge must make a new token out of earlier ones"
                )
            token_ids[left + right] = len(self._halves)
            self._halves.append((token_ids[left], token_ids[right]))
        self._made_of = {pair: token for token, pair in enumerate(self._halves) if pair}

        self.children: dict[int, int] = {}
        self.token_at = [_NO_TOKEN]
        is_reachable: list[bool] = []
        for token_text, token in token_ids.items():
            pair = self._halves[token]
            is_reachable.append(
                not pair
                or all(is_reachable[part] for part in pair)
                and self.apart(*pair, token)
            )
            if is_reachable[token]:
                self._insert([token_ids[char] for char in token_text], token)
        self.is_inner = bytearray(len(self.token_at))
        for edge in self.children:
            self.is_inner[edge >> 8] = True

    def _insert(self, token_bytes: list[int], token: int) -> None:
        node = _ROOT
        for byte in token_bytes:
            node = self.children.setdefault(node << 8 | byte, len(self.token_at))
            if node == len(self.token_at):
                self.token_at.append(_NO_TOKEN)
        self.token_at[node] = token

    def apart(self, left: int, right: int, rank_limit: int = _LOW_32_BITS_MASK) -> bool:
        """Return True if no merge ranked before ``rank_limit`` crosses the two tokens' boundary.

        The tokens' merges are undone in reverse order. On equal rank, the left merge applies first.
        """
        while self._made_of.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


class _TransitionTable:
    """A resizable hash table of non-negative integers with vectorized lookups and inserts."""

    def __init__(self) -> None:
        self._allocate(16)

    def _allocate(self, bits: int) -> None:
        self._bits, self._size = bits, 0
        self._keys, self._values = np.full((2, 1 << bits), _ABSENT)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first free slot if the key is absent."""
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != _ABSENT)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return slots

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``_ABSENT`` for missing keys."""
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if 3 * (self._size + len(keys)) > 2 * len(self._keys):
            occupied = self._keys != _ABSENT
            keys = np.append(keys, self._keys[occupied])
            values = np.append(values, self._values[occupied])
            self._allocate((2 * len(keys)).bit_length())
        self._size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]


class MergeTransducer:
    """Counts the BPE tokens in pre-tokenized pieces without materializing the tokens."""

    def __init__(
        self, merges: list[tuple[str, str]], max_states: int = 600_000
    ) -> None:
        """Start with an empty transition cache, which is reset once it exceeds ``max_states``."""
        self._merges = _MergeTrie(merges)
        self._max_states = max_states
        self._forget()

    def _forget(self) -> None:
        self._threads: list[bytes] = []
        self._states: dict[bytes, int] = {}
        self._final_counts = array("i")
        self._moves = _TransitionTable()
        self._state_of([_ROOT, _NO_TOKEN, 0])

    def _state_of(self, threads: list[int]) -> int:
        packed = array("i", threads).tobytes()
        state = self._states.setdefault(packed, len(self._threads))
        if state == len(self._threads):
            self._threads.append(packed)
            self._final_counts.append(threads[-1])
        return state

    def _compile(self, state: int, byte: int) -> int:
        """Compile a transition, packed as emitted count (high 32 bits) and next state (low 32)."""
        trie, threads = self._merges, []
        last_token, total = _NO_TOKEN, 0
        fields = iter(array("i", self._threads[state]))
        for node, prev_token, count in zip(fields, fields, fields):
            if child := trie.children.get(node << 8 | byte):
                token = trie.token_at[child]
                if last_token == _NO_TOKEN != token and trie.apart(prev_token, token):
                    last_token, total = token, count + 1
                if trie.is_inner[child]:
                    threads += child, prev_token, count
        threads += _ROOT, last_token, total
        if emitted := min(threads[2::3]):
            threads[2::3] = [count - emitted for count in threads[2::3]]
        return emitted << 32 | self._state_of(threads)

    def _transitions(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        keys = states << 8 | symbols
        transitions = self._moves.get(keys)
        if len(missing := np.flatnonzero(transitions == _ABSENT)):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            compiled = np.array(
                [self._compile(key >> 8, key & 0xFF) for key in new_keys.tolist()]
            )
            self._moves.add(new_keys, compiled)
            transitions[missing] = compiled[inverse]
        return transitions

    def _run(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from the given states; return exit states and token counts."""
        emitted = np.zeros_like(states)
        active = np.arange(len(states))
        for offset in range(sizes.max()):
            active = active[sizes[active] > offset]
            transitions = self._transitions(
                states[active], data[starts[active] + offset]
            )
            states[active] = transitions & _LOW_32_BITS_MASK
            emitted[active] += transitions >> 32
        return states, emitted

    def _chunk_maps(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        is_last: np.ndarray,
    ) -> np.ndarray:
        """Evaluate each chunk from the start state and from every exit state of the previous chunk.

        Returns:
            Three rows: the packed (chunk, state) entries in ascending order, each one's successor
            entry in the next chunk (``_ABSENT`` at the end of a piece), and its emitted count.
        """
        maps = np.empty((3, 0), np.int64)
        entries = np.arange(len(starts)) << 32 | _START
        while len(entries):
            chunks = entries >> 32
            exit_states, emitted = self._run(
                data, starts[chunks], sizes[chunks], entries & _LOW_32_BITS_MASK
            )
            is_piece_end = is_last[chunks]
            emitted[is_piece_end] += np.array(self._final_counts)[
                exit_states[is_piece_end]
            ]
            successors = np.where(is_piece_end, _ABSENT, chunks + 1 << 32 | exit_states)
            maps = np.hstack([maps, [entries, successors, emitted]])
            entries = np.setdiff1d(successors[~is_piece_end], maps[0])
        return maps[:, np.argsort(maps[0])]

    def count(self, pieces: pa.Array) -> np.ndarray:
        """Return the number of tokens in each piece. Pieces must be non-empty."""
        if len(self._threads) > self._max_states:
            self._forget()
        lengths = byte_lengths(pieces)
        starts, sizes, chunk_counts = split_spans(
            sizes_to_offsets(lengths)[:-1], lengths, _CHUNK_SIZE
        )
        chunk_offsets = sizes_to_offsets(chunk_counts)
        is_last = np.zeros(len(starts), bool)
        is_last[chunk_offsets[1:] - 1] = True
        entries, successors, emitted = self._chunk_maps(
            as_byte_buffer(pieces), starts, sizes, is_last
        )

        # Prefix scan by pointer jumping: after step r, each entry covers 2^r consecutive chunks.
        successors = np.where(
            successors == _ABSENT, _ABSENT, np.searchsorted(entries, successors)
        )
        while len(pending := np.flatnonzero(successors != _ABSENT)):
            emitted[pending] += emitted[successors[pending]]
            successors[pending] = successors[successors[pending]]
        return emitted[np.searchsorted(entries, chunk_offsets[:-1] << 32 | _START)]
