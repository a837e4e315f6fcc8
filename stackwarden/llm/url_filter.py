"""URL allowlists and blocklists, matched with a trie of host labels and path segments."""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    lit,
    regexp_extract,
    translate,
)

from stackwarden.llm.batches import broadcast, to_python_list, make_text_udf
from stackwarden.llm.documents import sanitize_text

Verdict = Literal["allow", "block"]

MAX_RULES_PER_TRIE = 200_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MATCH_SCHEMA = "length int, host_length int, verdict string, rule string"
_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Verdict
    host: str
    path: str = ""

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """Parse a rule such as `block example.org/private/`."""
        verdict, _, pattern = line.strip().partition(" ")
        host, slash, path = pattern.strip().partition("/")
        return cls(verdict, host, slash + path)


class _RuleMatch(NamedTuple):
    """A matching rule. Fields are ordered by precedence, so `max` selects the best match."""

    length: int
    host_length: int
    verdict: Verdict
    rule: str


@dataclass(slots=True)
class _Node:
    """A host or directory node. `endings` keys rules by their last, prefix-matched path segment."""

    labels: dict[str, "_Node"] = field(default_factory=dict)
    segments: dict[str, "_Node"] = field(default_factory=dict)
    endings: dict[str, _RuleMatch] = field(default_factory=dict)
    longest_ending: int = 0


class RuleTrie:
    """A trie of rules, indexed by host labels in reverse order and then by path segments."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._root = _Node()
        for rule in rules:
            self._add(*rule)

    def best_match(self, host: str, path: str) -> _RuleMatch | None:
        """Return the highest-precedence match, in time independent of the number of rules."""
        return max(self._matches(host, path), default=None)

    def _add(self, verdict: Verdict, host: str, path: str = "") -> None:
        if verdict not in ("allow", "block") or not host:
            raise ValueError(
                f"A rule needs allow or block, and a host: {verdict} {host}{path}"
            )
        host = host.translate(_LOWER_CASE)
        node = self._root
        for label in reversed(host.split(".")):
            node = node.labels.setdefault(label, _Node())
        *parent_segments, last_segment = path.split("/")
        for segment in parent_segments:
            node = node.segments.setdefault(segment, _Node())
        match = _RuleMatch(len(host + path), len(host), verdict, host + path)
        node.endings[last_segment] = max(match, node.endings.get(last_segment, match))
        node.longest_ending = max(node.longest_ending, len(last_segment))

    def _matches(self, host: str, path: str) -> Iterator[_RuleMatch]:
        segments = path.split("/")
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.labels.get(label)) is None:
                return
            path_node = host_node
            for segment in segments:
                for length in range(min(len(segment), path_node.longest_ending) + 1):
                    if match := path_node.endings.get(segment[:length]):
                        yield match
                if (path_node := path_node.segments.get(segment)) is None:
                    break


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    host = regexp_extract(url, _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    default: Verdict = "allow",
    rules_per_trie: int = MAX_RULES_PER_TRIE,
) -> DataFrame:
    """Return `page_id, host, path, rule, verdict` for every row, without a shuffle.

    The host follows the first `://` and is normalized only by lowercasing A-Z; the path ends at `?`
    or `#`. Both are empty if the URL is null or has no `://`. The longest matching rule (host plus
    path) takes precedence, with ties broken by the longer host and then by block over allow. If no
    rule matches, `rule` is null and the verdict is `default`. Null and duplicate ids are passed
    through unchanged.

    Each broadcast holds at most `rules_per_trie` rules; longer lists are split into several tries.

    Long URLs are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    url = sanitize_text("url")
    parsed = pages.select(
        "page_id",
        url_host(url).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    matches = [
        _build_match_udf(pages.sparkSession, rules[start : start + rules_per_trie])(
            "host", "path"
        )
        for start in range(0, max(len(rules), 1), rules_per_trie)
    ]
    return parsed.withColumn("best", array_max(array(*matches))).select(
        *parsed.columns,
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _build_match_udf(
    spark: SparkSession, rules: Sequence[Rule]
) -> Callable[..., Column]:
    broadcast_trie = broadcast(spark, RuleTrie(rules))

    def match_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(
            broadcast_trie.value.best_match,
            to_python_list(hosts),
            to_python_list(paths),
        )
        return pa.array(matches, _MATCH_TYPE)

    return make_text_udf(match_batch, _MATCH_SCHEMA)
