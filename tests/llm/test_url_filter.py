"""Tests for trie-based URL filtering against brute-force rule matching."""

import random

import pytest

from stackwarden.llm.url_filter import Rule, classify_urls
from tests.llm.corpus import PAGES_SCHEMA, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows


@pytest.mark.parametrize("rules_per_trie", [1000, 17])
def test_longest_matching_rule_takes_precedence(spark, rules_per_trie):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(
            f"/{s}" for s in rng.choices(["", "x", "xy"], k=rng.randrange(4))
        )

    def classify_brute_force(host: str, path: str) -> tuple:
        matches = [
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict,
                rule.host + rule.path,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return max(matches, default=(0, 0, "block", None))[:1:-1]

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(60)
    ]
    url_parts = [generate_host_and_path() for _ in range(1000)]
    pages_df = make_dataframe(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://{h}{p}?/x") for n, (h, p) in enumerate(url_parts)],
    )
    classified_df = classify_urls(
        pages_df, rules, default="block", rules_per_trie=rules_per_trie
    )
    assert collect_sorted_rows(classified_df) == [
        (n, *parts, *classify_brute_force(*parts)) for n, parts in enumerate(url_parts)
    ]


def test_every_edge_case_url_is_classified(spark):
    long_path = "/en/1" + "x/" * 500_000
    cases = [
        (None, "", "", None),
        ("example.org/en/1", "", "", None),
        (
            "HTTP://WWW.Example.ORG/en/12#/x",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", None),
        ("http://notexample.org/en/1", "notexample.org", "/en/1", None),
        ("http://É.net?u=http://example.org/en/1", "É.net", "", None),
        (f"://example.org{long_path}", "example.org", long_path, "example.org/en/1"),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, [(None, case[0]) for case in cases * 2])
    )
    actual = classify_urls(pages_df, [Rule.parse("block Example.org/en/1")]).collect()
    assert actual == [
        (None, *case[1:], "block" if case[3] else "allow") for case in cases * 2
    ]


def test_empty_rule_list_allows_all_and_invalid_rules_are_rejected(spark):
    pages_df = make_dataframe(spark, PAGES_SCHEMA, [(1, "http://a/")])
    assert collect_sorted_rows(classify_urls(pages_df, []), "rule", "verdict") == [
        (None, "allow")
    ]
    with pytest.raises(ValueError, match="deny"):
        classify_urls(pages_df, [Rule.parse("deny a/")])
