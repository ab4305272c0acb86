"""Byte-level pre-tokenizer, compiled to a finite-state transducer vectorized across text chunks.

The pre-tokenizer splits a text into *pieces*: contractions, runs of letters, digits or punctuation
with an optional leading space, and runs of whitespace. Tokens never cross piece boundaries.

A chunk's *state map* gives the transducer's exit state for each possible entry state. A prefix
scan composes these maps to determine the actual entry state of every chunk.
"""

import re
from collections.abc import Iterable
from enum import IntEnum

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from linewise.llm.arrays import sizes_to_offsets
from linewise.llm.batches import binary_array, byte_lengths, as_byte_buffer

# The first four kinds are the letters of the contractions 's 't 'm 'd 're 've 'll.
Kind = IntEnum("Kind", "STMD RV E L LETTER NUMBER QUOTE MARK SPACE BLANK", start=0)
State = IntEnum(
    "State", "CLOSED LETTERS NUMBERS MARKS SPACE BLANK QUOTE NEEDS_E NEEDS_L", start=0
)

_KIND_BY_CHARACTER = {
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "e": Kind.E,
    "l": Kind.L,
    "'": Kind.QUOTE,
    " ": Kind.SPACE,
}
_UNSEEN = 255
_CUT_HERE, _CUT_ONE_BACK = 1, 2
_CHUNK_SIZE = 128


def _initial_state(kind: Kind) -> State:
    """Return the state after the first character of a piece."""
    state_by_kind = {
        Kind.NUMBER: State.NUMBERS,
        Kind.QUOTE: State.QUOTE,
        Kind.MARK: State.MARKS,
        Kind.SPACE: State.SPACE,
        Kind.BLANK: State.BLANK,
    }
    return state_by_kind.get(kind, State.LETTERS)


def _transition(state: State, kind: Kind) -> tuple[State, int]:
    """Return the next state and flags marking a piece start at this or the previous character."""
    start_state = _initial_state(kind)
    run_state = State.MARKS if kind == Kind.QUOTE else start_state
    match state, kind:
        case State.SPACE | State.BLANK, Kind.SPACE | Kind.BLANK:
            return start_state, 0
        case State.SPACE, _:
            return run_state, _CUT_ONE_BACK
        case (
            (State.QUOTE, Kind.STMD) | (State.NEEDS_E, Kind.E) | (State.NEEDS_L, Kind.L)
        ):
            return State.CLOSED, 0
        case State.QUOTE, Kind.RV:
            return State.NEEDS_E, 0
        case State.QUOTE, Kind.L:
            return State.NEEDS_L, 0
        case State.QUOTE, _:
            return _transition(State.MARKS, kind)
        case State.NEEDS_E | State.NEEDS_L, _ if run_state == State.LETTERS:
            return run_state, _CUT_ONE_BACK
        case State.NEEDS_E | State.NEEDS_L | State.BLANK, _:
            return start_state, _CUT_ONE_BACK | _CUT_HERE
    return (run_state, 0) if run_state == state else (start_state, _CUT_HERE)


def _start_transition(state: State, kind: Kind) -> tuple[State, int]:
    """Like ``_transition``, but for the first character of a new text."""
    in_contraction = state in (State.NEEDS_E, State.NEEDS_L)
    return _initial_state(kind), _CUT_HERE | (_CUT_ONE_BACK if in_contraction else 0)


def _enumerate_state_maps(next_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all reachable state maps and a table of the next map's index per map and symbol."""
    maps = [tuple(range(len(next_states)))]
    next_indices = []
    for state_map in maps:
        for next_map in map(tuple, next_states[list(state_map)].T):
            if next_map not in maps:
                maps.append(next_map)
            next_indices.append(maps.index(next_map))
    return np.array(maps, np.uint8), np.array(next_indices, np.uint16).reshape(
        len(maps), -1
    )


def compose_prefixes(maps: np.ndarray) -> np.ndarray:
    """Return the composed state map of chunks 0 to i for every i, in O(log n) scan steps."""
    maps, stride = maps.copy(), 1
    while stride < len(maps):
        maps[stride:] = np.take_along_axis(maps[stride:], maps[:-stride], axis=1)
        stride *= 2
    return maps


class PreTokenizer:
    """Splits texts into byte-level tokenizer pieces. Each added token forms its own piece."""

    def __init__(self, added_tokens: Iterable[bytes]) -> None:
        symbols = [
            (step_fn, kind)
            for step_fn in (_transition, _start_transition)
            for kind in Kind
        ]
        transitions = [
            [step_fn(state, kind) for step_fn, kind in symbols] for state in State
        ]
        self._targets, self._cuts = (
            np.array(transitions, np.uint8).transpose(2, 0, 1).copy()
        )
        self._maps, self._extended = _enumerate_state_maps(self._targets)
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._classify(np.arange(256))
        for characters, kind in _KIND_BY_CHARACTER.items():
            self._kinds[list(characters.encode())] = kind

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's kind, probing ``tokenizers`` to match its Unicode version."""
        byte_level = ByteLevel(add_prefix_space=False)
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNSEEN]):
            matching_kinds = (
                kind
                for probe, kind in (
                    ("a", Kind.LETTER),
                    ("1", Kind.NUMBER),
                    ("!", Kind.MARK),
                )
                if len(byte_level.pre_tokenize_str(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_kinds, Kind.BLANK)
        return self._kinds[code_points]

    def _kinds_of_bytes(self, data: bytes) -> np.ndarray:
        """Return a per-byte array with each character's kind stored at its first byte."""
        kinds = np.frombuffer(
            bytearray(data.translate(self._kinds[:256].tobytes())), np.uint8
        )
        non_ascii = data.translate(None, bytes(range(128))).decode().encode("utf-32-le")
        is_lead_byte = np.frombuffer(data, np.uint8) >= 0xC0
        kinds[is_lead_byte] = self._classify(np.frombuffer(non_ascii, "<u4"))
        return kinds

    def _piece_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the symbols that start a piece. Loops are vectorized across chunks."""
        alphabet_size = self._targets.shape[1]
        padding = np.full(_CHUNK_SIZE - len(symbols) % _CHUNK_SIZE, len(Kind), np.uint8)
        columns = np.concatenate([symbols, padding]).reshape(-1, _CHUNK_SIZE).T.copy()

        map_indices = np.zeros(columns.shape[1], np.uint16)
        for column in columns:
            map_indices = self._extended.take(map_indices * alphabet_size + column)
        exit_states = compose_prefixes(self._maps[map_indices])[:, State.CLOSED]

        states = np.insert(exit_states[:-1], 0, State.CLOSED)
        cuts = np.empty_like(columns)
        for position, column in enumerate(columns):
            indices = (states * alphabet_size + column).astype(np.intp)
            states, cuts[position] = self._targets.take(indices), self._cuts.take(
                indices
            )
        cuts = cuts.T.ravel()[: len(symbols) + 1]
        return (cuts[:-1] & _CUT_HERE | cuts[1:] & _CUT_ONE_BACK) > 0

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pieces of all texts as a binary array, and the piece count per text."""
        data = as_byte_buffer(texts).tobytes()
        offsets = sizes_to_offsets(byte_lengths(texts))
        added_token_spans = [
            match.span()
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
            for match in self._added.finditer(data, start, end)
        ]
        reset_offsets = np.union1d(offsets, np.array(added_token_spans, np.int64))
        symbols = self._kinds_of_bytes(data)
        symbols[reset_offsets[:-1]] += len(Kind)

        is_first_byte = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
        is_piece_start = np.zeros(len(data), bool)
        is_piece_start[is_first_byte] = self._piece_starts(symbols[is_first_byte])
        for start, end in added_token_spans:
            is_piece_start[start + 1 : end] = False
        starts = np.flatnonzero(is_piece_start)
        pieces = binary_array(data, np.diff(starts, append=len(data)))
        return pieces, np.diff(np.searchsorted(starts, offsets))
