"""Tests for secret scanning. All credentials are fake and generated from random characters."""

import random
import re
import string

import pyarrow as pa
import pytest

from stackwarden.llm.automata import infer_automaton
from tests.llm.corpus import words

BASE62 = string.digits + string.ascii_letters
HEX = "0123456789abcdef"


def fake_secrets(
    prefix: str, alphabet: str, length: int, count: int, seed: int = 0
) -> list[str]:
    rng = random.Random(f"{prefix}{seed}")
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def non_secret_tokens(count: int, seed: int) -> list[str]:
    return [
        f"{'' if n % 2 else '/-_.'[n // 2 % 4]}".join(words(8, seed + n))
        for n in range(count)
    ]


def ascii_only(tokens: list[str]) -> list[str]:
    return [token.encode("ascii", "ignore").decode() for token in tokens]


def test_state_merging_preserves_prefix_and_collapses_random_suffix():
    automaton = infer_automaton(fake_secrets("key_", HEX, 30, 300))
    assert 5 <= len(automaton.costs) <= 12
    assert all(
        sum(2**-cost for cost in state) == pytest.approx(1) for state in automaton.costs
    )
    [unseen] = fake_secrets("key_", HEX, 30, 1, seed=1)
    assert automaton.bits(unseen) == pytest.approx(30 * 4, abs=12)
    assert automaton.bits(unseen.replace("key", "yek")) > automaton.bits(unseen) + 15
