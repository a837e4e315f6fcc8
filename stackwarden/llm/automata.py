"""Probabilistic automata inferred from example strings by merging prefix-tree states.

The method is ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a
state merging method", 1994). States count the exact characters they emit, so fixed prefixes are
learned, but transitions depend only on the character class: digit, lowercase, uppercase or a
specific symbol. This keeps random substrings from spreading the counts over thousands of branches.
"""

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

ALPHABET = string.digits + string.ascii_letters + "+/_.=-"

_CHAR_CODES = {char: code for code, char in enumerate(ALPHABET)}
_END_CODE = len(ALPHABET)
_CHAR_CLASSES = [
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    *"+/_.=-",
]
_CHAR_CLASS_BY_CODE = [
    char_class for char_class, chars in enumerate(_CHAR_CLASSES) for _ in chars
]

# A random token format uses either all or none of a group. End-of-string has its own group.
_CHAR_GROUPS = [
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
    *"+/_.=-",
    ["end"],
]
_CHAR_GROUP_SIZES = np.array([len(group) for group in _CHAR_GROUPS])
_CHAR_GROUP_BY_CODE = np.repeat(np.arange(len(_CHAR_GROUPS)), _CHAR_GROUP_SIZES)
_UNSEEN_WEIGHT = 0.01


@dataclass(eq=False)
class _State:
    counts: np.ndarray = field(default_factory=lambda: np.zeros(_END_CODE + 1))
    successors: dict[int, "_State"] = field(default_factory=dict)
    visits: int = 0

    def shares(self) -> np.ndarray:
        """Return the relative emission frequency of each character and character group."""
        return (
            np.append(self.counts, np.bincount(_CHAR_GROUP_BY_CODE, self.counts))
            / self.visits
        )


@dataclass(frozen=True)
class Automaton:
    """Emission costs in bits and transitions, indexed by state and character.

    State 0 is the start state. The last state is the fallback for paths not seen in the examples.
    """

    costs: list[list[float]]
    successors: list[list[int]]

    def bits(self, word: str) -> float:
        """Return the negative log2 probability of `word`, a string over `ALPHABET`."""
        state, total = 0, 0.0
        for code in map(_CHAR_CODES.__getitem__, word):
            total += self.costs[state][code]
            state = self.successors[state][code]
        return total + self.costs[state][_END_CODE]


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Infer an automaton by merging statistically compatible prefix-tree states."""
    states = [_build_prefix_tree(sorted(examples))]
    while frontier := [
        (parent, char_class, state)
        for parent in states
        for char_class, state in parent.successors.items()
        if state not in states
    ]:
        parent, char_class, state = max(frontier, key=lambda edge: edge[2].visits)
        frequencies = state.shares()
        candidates = sorted(
            states, key=lambda other: np.abs(other.shares() - frequencies).sum()
        )
        target = next(
            (s for s in candidates if _are_compatible(s, state, significance)), None
        )
        if target is None:
            states.append(state)
        else:
            parent.successors[char_class] = target
            _merge_subtree(state, target)
    return _build_smoothed_automaton(states)


def looks_random(word: str) -> bool:
    """Return whether digits, lowercase and uppercase alternate more than in names and words."""
    char_classes = [
        _CHAR_CLASS_BY_CODE[_CHAR_CODES[char]] for char in word if char.isalnum()
    ]
    return 4 * sum(left != right for left, right in pairwise(char_classes)) >= len(word)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for code in (*map(_CHAR_CODES.__getitem__, example), _END_CODE):
            state.counts[code] += 1
            state.visits += 1
            if code != _END_CODE:
                state = state.successors.setdefault(_CHAR_CLASS_BY_CODE[code], _State())
    return root


def _are_compatible(target: _State, subtree: _State, significance: float) -> bool:
    """Return whether two states and all their corresponding descendants pass Hoeffding's test."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(target, subtree)]
    while pairs:
        left, right = pairs.pop()
        hoeffding_bound = scale * (left.visits**-0.5 + right.visits**-0.5)
        if hoeffding_bound >= 1:
            continue
        if np.abs(left.shares() - right.shares()).max() > hoeffding_bound:
            return False
        common_classes = left.successors.keys() & right.successors.keys()
        pairs += [(left.successors[c], right.successors[c]) for c in common_classes]
    return True


def _merge_subtree(subtree: _State, target: _State) -> None:
    """Merge a subtree's counts and transitions into the corresponding states under `target`."""
    pairs = [(target, subtree)]
    while pairs:
        dst, src = pairs.pop()
        dst.counts += src.counts
        dst.visits += src.visits
        for char_class, successor in src.successors.items():
            if dst.successors.setdefault(char_class, successor) is not successor:
                pairs.append((dst.successors[char_class], successor))


def _build_smoothed_automaton(states: list[_State]) -> Automaton:
    """Apply Witten-Bell smoothing: states that emit more distinct characters back off more."""
    counts = np.array([state.counts for state in states])
    counts = np.vstack([counts, counts.sum(axis=0)])
    group_counts = (
        np.array([np.bincount(_CHAR_GROUP_BY_CODE, row) for row in counts])
        + _UNSEEN_WEIGHT
    )
    group_counts += group_counts[-1] / group_counts[-1].sum()
    backoff = (
        group_counts / group_counts.sum(axis=1, keepdims=True) / _CHAR_GROUP_SIZES
    )[:, _CHAR_GROUP_BY_CODE]
    n_distinct = np.count_nonzero(counts, axis=1, keepdims=True) + _UNSEEN_WEIGHT
    probs = (counts + n_distinct * backoff) / (
        counts.sum(axis=1, keepdims=True) + n_distinct
    )

    state_ids = {state: state_id for state_id, state in enumerate(states)}
    successors = [
        [
            state_ids.get(state.successors.get(c), len(states))
            for c in _CHAR_CLASS_BY_CODE
        ]
        for state in [*states, _State()]
    ]
    return Automaton((-np.log2(probs)).tolist(), successors)
