"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces match the standard split pattern: a contraction ('s 't 're 've 'm 'll 'd); a run of
letters, numbers or other symbols with an optional leading space; or a run of whitespace, excluding
its last character when more text follows.

A small finite automaton consumes character classes, with each character represented by its state
transition function. Function composition is associative, so a parallel prefix scan computes the state
after every character in a few array passes (Hillis and Steele, 1986). Piece boundaries are then
determined from the previous, current and next states.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.llm.kernels import characters
from reelkin.llm.kernels.arrays import binary_column, flatten_bytes

# STMD, RV, E and L are the letters used in contractions. BLANK is any whitespace except U+0020.
Kind = IntEnum("Kind", "SYMBOL QUOTE SPACE BLANK NUMBER LETTER STMD RV E L", start=0)

# EDGE marks the start and end of a text. QUOTE, QUOTE_RV and QUOTE_L are partial matches of a CONTRACTION.
State = IntEnum(
    "State",
    "EDGE SPACE BLANK NUMBER SYMBOLS WORD QUOTE QUOTE_RV QUOTE_L CONTRACTION",
    start=0,
)

_CONTRACTION_STEPS = {
    (State.QUOTE, Kind.STMD): State.CONTRACTION,
    (State.QUOTE, Kind.RV): State.QUOTE_RV,
    (State.QUOTE, Kind.L): State.QUOTE_L,
    (State.QUOTE_RV, Kind.E): State.CONTRACTION,
    (State.QUOTE_L, Kind.L): State.CONTRACTION,
}
_PLAIN_STEPS = {
    Kind.SYMBOL: State.SYMBOLS,
    Kind.SPACE: State.SPACE,
    Kind.BLANK: State.BLANK,
    Kind.NUMBER: State.NUMBER,
}
_WHITESPACE_STATES = (State.SPACE, State.BLANK)
_UNDECIDED = (State.QUOTE_RV, State.QUOTE_L)


def _next_state(state: State, kind: Kind) -> State:
    if kind == Kind.QUOTE:
        continues_piece = state in (State.SPACE, State.SYMBOLS, State.QUOTE)
        return State.SYMBOLS if continues_piece else State.QUOTE
    return _CONTRACTION_STEPS.get((state, kind), _PLAIN_STEPS.get(kind, State.WORD))


def _starts_piece(prev_state: State, state: State, next_state: State) -> bool:
    if state in _WHITESPACE_STATES:
        return prev_state not in _WHITESPACE_STATES or next_state not in (
            *_WHITESPACE_STATES,
            State.EDGE,
        )
    if prev_state == State.SPACE or state == State.CONTRACTION:
        return False
    if state in _UNDECIDED:
        return next_state != State.CONTRACTION
    if state == State.WORD:
        return prev_state not in (State.WORD, *_UNDECIDED)
    if state == State.SYMBOLS:
        return prev_state not in (State.SYMBOLS, State.QUOTE)
    return prev_state != state


class _Automaton(NamedTuple):
    """Automaton lookup tables. The constant transition function to state s has ID s."""

    function_of_character: np.ndarray
    first_then_second: np.ndarray
    starts_piece: np.ndarray


@cache
def _build_automaton() -> _Automaton:
    kinds = np.select(
        [characters.is_letter(), characters.is_number(), characters.is_white_space()],
        np.uint8([Kind.LETTER, Kind.NUMBER, Kind.BLANK]),
        np.uint8(Kind.SYMBOL),
    )
    overrides = {
        "'": Kind.QUOTE,
        " ": Kind.SPACE,
        "stmd": Kind.STMD,
        "rv": Kind.RV,
        "e": Kind.E,
        "l": Kind.L,
    }
    for chars, kind in overrides.items():
        kinds[list(map(ord, chars))] = kind

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    kind_transitions = [
        tuple(_next_state(state, kind) for state in State) for kind in Kind
    ]
    functions = list(
        dict.fromkeys([(state,) * len(State) for state in State] + kind_transitions)
    )
    for function in functions:
        functions += {
            compose(function, transition) for transition in kind_transitions
        }.difference(functions)
    function_ids = {function: index for index, function in enumerate(functions)}
    return _Automaton(
        np.uint8([function_ids[function] for function in kind_transitions])[kinds],
        np.uint8(
            [
                [function_ids[compose(first, second)] for second in functions]
                for first in functions
            ]
        ),
        np.array([_starts_piece(*states) for states in product(State, repeat=3)]),
    )


def _scan_states(code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the state after each character. Constant functions ignore earlier input, so they finish early."""
    automaton = _build_automaton()
    functions = automaton.function_of_character.take(code_points)
    functions[text_starts] = automaton.first_then_second[
        State.EDGE, functions[text_starts]
    ]
    pending = np.flatnonzero(functions >= len(State))
    stride = 1
    while len(pending):
        composed = automaton.first_then_second[
            functions[pending - stride], functions[pending]
        ]
        functions[pending] = composed
        pending = pending[composed >= len(State)]
        stride = 2 * stride
    return functions


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize `texts` and return the pieces as byte slices, with each text's offset into them."""
    data, byte_offsets = flatten_bytes(texts)
    code_points, offsets = characters.code_points(texts)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    states = _scan_states(code_points, offsets[nonempty_rows]).astype(np.uint16)
    prev_states = np.roll(states, 1)
    next_states = np.roll(states, -1)
    prev_states[offsets[nonempty_rows]] = next_states[
        offsets[nonempty_rows + 1] - 1
    ] = State.EDGE
    is_start = _build_automaton().starts_piece.take(
        (prev_states * len(State) + states) * len(State) + next_states
    )
    starts = characters.character_starts(data).take(np.flatnonzero(is_start))
    return binary_column(data, np.append(starts, len(data))), np.searchsorted(
        starts, byte_offsets
    )
