"""Small synthetic corpora for the tests."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Column names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    """row row_key digest salt _salt size score kept topic n_tokens draw rank slot shard
    spans fingerprint words terms host path paths repeat label node probability key
    _chunk serial document""".split()
)


def words(count: int, seed: int) -> list[str]:
    """Generate random words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si to vé zü".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(count, seed))


LONG_TEXT = random_text(450_000, seed=0)

# Covers nulls in every column, empty and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", None),
    (4, "One", None, "a"),
    (5, "oNE", "en", "b"),
    (6, LONG_TEXT, "de", "b"),
    (7, f"{LONG_TEXT} end", "de", "a"),
    (8, random_text(30, 1), "en", "a"),
    (8, random_text(30, 1), "en", "a"),
    (8, random_text(30, 2), "en", "a"),
    (None, random_text(30, 2), "en", "b"),
    (None, random_text(30, 3), "fr", "b"),
    (-9, "nul\0 É 𝛼 👩‍👩‍👧", "fr", "b"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from tuples, filling omitted columns with nulls."""
    return make_dataframe(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting or dotted names, which every operator must tolerate."""
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of `EDGE_CASE_ROWS` with the conflicting columns added."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def brute_force_components(
    values: dict[int, Hashable], is_linked: Callable[..., bool]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component by comparing all pairs of values."""
    component_ids = {key: key for key in values}
    for left, right in combinations(values, 2):
        if component_ids[left] != component_ids[right] and is_linked(
            values[left], values[right]
        ):
            new_label, old_label = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                key: new_label if label == old_label else label
                for key, label in component_ids.items()
            }
    return component_ids
