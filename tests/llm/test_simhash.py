"""Tests for SimHash and similarity search against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from stackwarden.llm.simhash import (
    as_hex,
    find_similar_fingerprints,
    cluster_fingerprints,
    compute_fingerprints,
    hamming_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    brute_force_components,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text: str | None, width: int) -> int:
    tokens = (text or "").lower().split()
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    totals = [0] * 64
    for shingle, count in Counter(
        tuple(tokens[start : start + width]) for start in starts
    ).items():
        shingle_hash = 42
        for word in shingle:
            shingle_hash = xxhash.xxh64_intdigest(word.encode(), shingle_hash)
        for bit in range(64):
            totals[bit] += count.bit_length() * (1 if shingle_hash >> bit & 1 else -1)
    return to_signed_int64(sum(1 << bit for bit in range(64) if totals[bit] > 0))


def generate_clustered_fingerprints() -> list[int]:
    rng = random.Random(1)
    centers = [0, 2**63, *(rng.getrandbits(64) for _ in range(6))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(500)
    )
    return [to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks]


@pytest.mark.parametrize("width", [1, 5])
def test_fingerprints_match_reference_simhash(spark, width):
    repetitive_texts = [
        f"{'a b ' * repeats}{random_text(9, repeats)}"
        for repeats in (3, 4, 5, 9, 70, 1000)
    ]
    texts = [
        None,
        "",
        " ",
        "Ä b",
        *repetitive_texts,
        *(random_text(count, count) for count in range(1, 40)),
    ]
    actual = collect_sorted_rows(
        compute_fingerprints(documents(spark, enumerate(texts)), width=width)
    )
    assert actual == [
        (n, compute_reference_simhash(text, width)) for n, text in enumerate(texts)
    ]


def test_similarity_decreases_as_more_text_changes(spark):
    texts = [
        f"{random_text(overlap, 1)} {random_text(1000 - overlap, 2)}"
        for overlap in (1000, 980, 600, 0)
    ]
    fingerprints_df = compute_fingerprints(documents(spark, enumerate(texts)))
    original = lit(compute_reference_simhash(texts[0], 5))
    scores = [
        row[1]
        for row in collect_sorted_rows(
            fingerprints_df.select(
                "doc_id", hamming_similarity("fingerprint", original)
            )
        )
    ]
    assert scores[0] == 1 >= scores[1] > 0.85 > scores[2] > scores[3] > 0.3


def test_every_edge_case_row_gets_a_fingerprint(spark):
    fingerprints_df = compute_fingerprints(edge_case_documents(spark))
    assert_same_rows(
        collect_sorted_rows(fingerprints_df, "doc_id"),
        [row[:1] for row in EDGE_CASE_ROWS],
    )
    hex_by_id = dict(
        collect_sorted_rows(fingerprints_df.select("doc_id", as_hex("fingerprint")))
    )
    assert (
        hex_by_id[1]
        == hex_by_id[2]
        == hex_by_id[3]
        == "0" * 16
        != hex_by_id[4]
        == hex_by_id[5]
    )


def test_fingerprint_plan_avoids_python_udfs_and_aggregates_before_shuffle(spark):
    fingerprints_df = compute_fingerprints(documents(spark, [(1, "a")]))
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_sum"
    )


def test_duplicate_rows_within_and_across_partitions_keep_their_fingerprints(spark):
    rows = (
        [(None, random_text(200, 1))] * 300
        + [(None, "")] * 20
        + [(1, random_text(200, 2))]
    )
    actual = collect_sorted_rows(
        compute_fingerprints(documents(spark, rows).repartition(7))
    )
    assert_same_rows(
        actual, [(n, compute_reference_simhash(text, 5)) for n, text in rows]
    )


@pytest.mark.parametrize(
    "radius, key_blocks, tile_side", [(3, 3, 1000), (3, 2, 7), (6, 1, 20)]
)
def test_search_finds_each_pair_within_radius_exactly_once(
    scattered, radius, key_blocks, tile_side
):
    values = generate_clustered_fingerprints()
    fingerprints_df = make_dataframe(scattered, FINGERPRINT_SCHEMA, enumerate(values))
    matches_df = find_similar_fingerprints(
        fingerprints_df, radius=radius, key_blocks=key_blocks, tile_side=tile_side
    )
    pairs = ((*pair, distance(*pair)) for pair in combinations(sorted(set(values)), 2))
    assert collect_sorted_rows(matches_df) == [
        pair for pair in pairs if pair[2] <= radius
    ]


def test_clusters_and_neighbor_counts_match_brute_force(scattered):
    values = dict(enumerate(generate_clustered_fingerprints()))
    cluster_ids = brute_force_components(
        values, lambda left, right: distance(left, right) <= 3
    )
    assert collect_sorted_rows(
        cluster_fingerprints(
            make_dataframe(scattered, FINGERPRINT_SCHEMA, values.items())
        )
    ) == [
        (
            n,
            value,
            cluster_ids[n],
            sum(distance(value, other) <= 3 for other in values.values()) - 1,
        )
        for n, value in values.items()
    ]


def test_clustering_handles_null_and_duplicate_ids(spark):
    fingerprints_df = make_dataframe(
        spark, FINGERPRINT_SCHEMA, [(None, 1), (5, 0), (5, 0), (None, -1)]
    )
    assert collect_sorted_rows(cluster_fingerprints(fingerprints_df)) == [
        (None, -1, None, 0),
        (None, 1, 5, 2),
        (5, 0, 5, 2),
        (5, 0, 5, 2),
    ]
