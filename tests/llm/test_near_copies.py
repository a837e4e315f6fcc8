"""Tests for near-duplicate clustering of synthetic texts, checked against a brute-force comparison."""

import random
from functools import cache

from stackwarden.llm.jaccard import Similarity
from stackwarden.llm.jaccard_blocks import assign_blocks
from stackwarden.llm.jobs import document_fingerprints
from stackwarden.llm.near_copies import _cluster_candidates, cluster_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    brute_force_components,
    edge_case_documents,
    random_text,
    words,
)
from tests.support import (
    assert_same_rows,
    finished_stages,
    make_dataframe,
    collect_sorted_rows,
)

RESULT_COLUMNS = ("doc_id", "class_id", "n_links")


@cache
def terms(text: str | None) -> frozenset:
    tokens = (text or "").lower().split()
    starts = range(max(len(tokens) - 4, bool(tokens)))
    return frozenset(tuple(tokens[start : start + 5]) for start in starts)


def similar(one: str | None, other: str | None) -> bool:
    overlap = len(terms(one) & terms(other))
    return 5 * overlap >= 4 * (len(terms(one)) + len(terms(other)) - overlap)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    component_ids = brute_force_components(dict(enumerate(texts)), similar)
    indices_with_id = [i for i in component_ids if ids[i] is not None]
    return [
        (
            ids[i],
            min(
                (
                    ids[j]
                    for j in indices_with_id
                    if component_ids[j] == component_ids[i]
                ),
                default=None,
            ),
            sum(similar(text, other) for other in texts) - 1,
        )
        for i, text in enumerate(texts)
    ]


def test_job_clusters_near_duplicates_regardless_of_fingerprint_distance(
    spark, tmp_path
):
    # The longest text has 100 shingles: sharing 80 exactly meets the threshold, and 79 does not.
    rows = list(
        enumerate(
            random_text(count, seed) for seed in range(60) for count in (104, 84, 83)
        )
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_rows(
        document_fingerprints(spark, str(tmp_path)), *RESULT_COLUMNS, "fingerprint"
    )
    assert [row[:3] for row in actual] == [
        (n, n - n % 3, (1, 2, 1)[n % 3]) for n, _ in rows
    ]
    fingerprints = [int(row[3], 16) for row in actual]
    assert (
        max(
            (left ^ right).bit_count()
            for left, right in zip(fingerprints[::3], fingerprints[1::3])
        )
        > 14
    )


def test_chains_and_dense_blocks_match_brute_force(scattered):
    rng = random.Random(1)
    base_words = words(80, 1)
    chain_words = words(400, 2)
    edits = (
        {pos: f"edit{n}" for pos in rng.sample(range(80), n % 3)} for n in range(90)
    )
    variants = [
        " ".join(edit.get(pos, word) for pos, word in enumerate(base_words))
        for edit in edits
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts = [*variants, *chain, *chain[:5], *(random_text(n, n) for n in range(20))]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result_df = cluster_near_duplicates(
        documents(scattered, rows), Similarity(chunk_tokens=500)
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_clusters(rows)


def test_assigns_cluster_and_fingerprint_to_every_edge_case_row(spark, tmp_path):
    edge_case_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_rows(
        document_fingerprints(spark, str(tmp_path)), *RESULT_COLUMNS, "fingerprint"
    )
    assert_same_rows([row[:3] for row in actual], brute_force_clusters(EDGE_CASE_ROWS))
    assert sum(int(row[3], 16) == 0 for row in actual) == 3


def test_shuffles_only_candidate_texts(scattered):
    rng = random.Random(2)
    unrelated_texts = [
        " ".join(rng.randbytes(100).hex() for _ in range(200)) for _ in range(50)
    ]
    short_edge_case_rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 1_000]
    rows = [
        *enumerate(unrelated_texts, 10),
        (8, random_text(31, 1)),
        *short_edge_case_rows,
    ]
    with finished_stages(scattered) as stages:
        actual = collect_sorted_rows(
            cluster_near_duplicates(documents(scattered, rows)), *RESULT_COLUMNS
        )
    assert_same_rows(actual, brute_force_clusters(rows))
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(map(len, unrelated_texts)) / 2
    )


def test_term_ranking_shuffles_each_row_fewer_than_four_times(scattered):
    token_rows = [
        (node, 500, node % 10 * 500 + offset)
        for node in range(20)
        for offset in range(500)
    ]
    tokens_df = make_dataframe(
        scattered, "node bigint, size bigint, token bigint", token_rows
    )
    with finished_stages(scattered) as stages:
        members = collect_sorted_rows(
            assign_blocks(tokens_df, 99, chunk_tokens=1_000), "node", "hub"
        )
    assert members == [(node, node % 10) for node in range(20)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 4 * len(token_rows)


def test_terms_of_isolated_pairs_are_shuffled_to_tiles_once(scattered):
    rng = random.Random(3)
    shared_terms = [[rng.getrandbits(63) for _ in range(2_000)] for _ in range(20)]
    rows = [(node, 1, 2_001, [*shared_terms[node % 20], node]) for node in range(40)]
    term_sets_df = make_dataframe(
        scattered, "node bigint, copies bigint, size bigint, terms array<bigint>", rows
    )
    with finished_stages(scattered) as stages:
        actual = collect_sorted_rows(
            _cluster_candidates(term_sets_df, Similarity(chunk_tokens=5_000))
        )
    assert actual == [(node, node % 20, 1) for node in range(40)]
    shuffle_writes = [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes()) for stage in stages
    ]
    n_shuffled_sets = sum(
        n_records
        for n_records, n_bytes in shuffle_writes
        if n_bytes > 4_000 * n_records
    )
    # Each pass may shuffle the term sets for a join; only the first also shuffles them to a tile.
    assert 0 < n_shuffled_sets <= 3 * len(rows)
