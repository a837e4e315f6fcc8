r"""Regex-free pre-tokenization: split texts into the pieces byte-level BPE encodes separately.

The pre-tokens are the matches of the standard split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point has a character class, and each class defines a transition function of a small
finite automaton. Function composition is associative, so a vectorized prefix scan gives the state
after every code point. That state and its two neighbors determine whether a pre-token starts there.
"""

import sys
import unicodedata
from enum import IntEnum
from itertools import product

import numpy as np

# The code points with Unicode's White_Space property.
_WHITE_SPACE = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"

# Letters and numbers added in Unicode 16, which are missing from Python 3.13's tables (15.1).
_NEW_LETTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4
    11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D
    16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"""
_NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"


class _CharClass(IntEnum):
    """Character classes. Letters that occur in contractions have dedicated classes."""

    SYMBOL = 0
    NUMBER = 1
    SPACE = 2
    BLANK = 3
    APOSTROPHE = 4
    LETTER = 5
    S_T_M_D = 6
    R_V = 7
    E = 8
    L = 9


class _State(IntEnum):
    """Automaton state after a code point. `EDGE` marks the boundary before and after each text."""

    EDGE = 0
    SYMBOLS = 1
    NUMBER = 2
    SPACE = 3
    BLANK = 4
    WORD = 5
    APOSTROPHE = 6
    AWAITS_E = 7
    AWAITS_L = 8
    CONTRACTION = 9


_LITERAL_CHAR_CLASSES = {
    " ": _CharClass.SPACE,
    "'": _CharClass.APOSTROPHE,
    "stmd": _CharClass.S_T_M_D,
    "rv": _CharClass.R_V,
    "e": _CharClass.E,
    "l": _CharClass.L,
}
_DEFAULT_TRANSITIONS = {
    _CharClass.SYMBOL: _State.SYMBOLS,
    _CharClass.NUMBER: _State.NUMBER,
    _CharClass.SPACE: _State.SPACE,
    _CharClass.BLANK: _State.BLANK,
    _CharClass.APOSTROPHE: _State.APOSTROPHE,
}
_SPECIAL_TRANSITIONS = {
    (_State.SYMBOLS, _CharClass.APOSTROPHE): _State.SYMBOLS,
    (_State.SPACE, _CharClass.APOSTROPHE): _State.SYMBOLS,
    (_State.APOSTROPHE, _CharClass.APOSTROPHE): _State.SYMBOLS,
    (_State.APOSTROPHE, _CharClass.S_T_M_D): _State.CONTRACTION,
    (_State.APOSTROPHE, _CharClass.R_V): _State.AWAITS_E,
    (_State.APOSTROPHE, _CharClass.L): _State.AWAITS_L,
    (_State.AWAITS_E, _CharClass.E): _State.CONTRACTION,
    (_State.AWAITS_L, _CharClass.L): _State.CONTRACTION,
}
# For each state, the previous states from which it continues the same pre-token.
_CONTINUATION_STATES = {
    _State.WORD: {_State.WORD, _State.SPACE, _State.AWAITS_E, _State.AWAITS_L},
    _State.NUMBER: {_State.NUMBER, _State.SPACE},
    _State.SYMBOLS: {_State.SYMBOLS, _State.SPACE, _State.APOSTROPHE},
    _State.CONTRACTION: set(_State),
}


class PreTokenizer:
    """Finds pre-token boundaries with a prefix scan over precomputed transition tables."""

    def __init__(self) -> None:
        class_transitions = [
            tuple(_next_state(state, char_class) for state in _State)
            for char_class in _CharClass
        ]
        # Constant functions come first, so the one that always returns state `s` has id `s`.
        transitions = _composition_closure(
            [(state,) * len(_State) for state in _State] + class_transitions
        )
        ids = {transition: i for i, transition in enumerate(transitions)}
        self._function_of = np.uint8(
            [ids[transition] for transition in class_transitions]
        )[_code_point_classes()]
        self._composed = np.uint8(
            [[ids[_compose(f, g)] for g in transitions] for f in transitions]
        )
        self._from_edge = np.uint8(
            [transition[_State.EDGE] for transition in transitions]
        )
        self._opens = np.array(
            [_is_token_start(*context) for context in product(_State, repeat=3)]
        )

    def piece_starts(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of pre-token starts in concatenated non-empty texts."""
        states = self._scan(code_points, text_starts)
        prev_states = np.roll(states, 1)
        next_states = np.roll(states, -1)
        prev_states[text_starts] = next_states[text_starts - 1] = _State.EDGE
        context_ids = (prev_states.astype(np.uint16) * len(_State) + states) * len(
            _State
        ) + next_states
        return self._opens[context_ids]

    def _scan(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Compose transitions with a doubling stride until every position resolves to a state."""
        transitions = self._function_of[code_points]
        transitions[text_starts] = self._from_edge[transitions[text_starts]]
        stride = 1
        while len(unresolved := np.flatnonzero(transitions >= len(_State))):
            preceding = transitions[unresolved - stride]
            transitions[unresolved] = self._composed[preceding, transitions[unresolved]]
            stride *= 2
        return transitions


def _next_state(state: _State, char_class: _CharClass) -> _State:
    return _SPECIAL_TRANSITIONS.get(
        (state, char_class), _DEFAULT_TRANSITIONS.get(char_class, _State.WORD)
    )


def _is_token_start(prev_state: _State, state: _State, next_state: _State) -> bool:
    whitespace = (_State.SPACE, _State.BLANK)
    if state in whitespace:
        return prev_state not in whitespace or next_state not in (
            *whitespace,
            _State.EDGE,
        )
    if state in (_State.AWAITS_E, _State.AWAITS_L):
        return next_state != _State.CONTRACTION
    return prev_state not in _CONTINUATION_STATES.get(state, ())


def _compose(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _composition_closure(transitions: list[tuple]) -> list[tuple]:
    """Return the closure of `transitions` under composition, with the inputs listed first."""
    closure = list(dict.fromkeys(transitions))
    while new := {_compose(f, g) for f in closure for g in closure}.difference(closure):
        closure += sorted(new)
    return closure


def _code_point_classes() -> np.ndarray:
    by_category = {"L": _CharClass.LETTER, "N": _CharClass.NUMBER}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(
        (by_category.get(c[0], _CharClass.SYMBOL) for c in categories), np.uint8
    )
    for ranges, char_class in (
        (_WHITE_SPACE, _CharClass.BLANK),
        (_NEW_LETTERS, _CharClass.LETTER),
        (_NEW_NUMBERS, _CharClass.NUMBER),
    ):
        for bounds in (entry.split("-") for entry in ranges.split()):
            classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = char_class
    for characters, char_class in _LITERAL_CHAR_CLASSES.items():
        classes[list(map(ord, characters))] = char_class
    return classes
