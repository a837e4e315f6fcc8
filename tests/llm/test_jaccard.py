"""Tests for the Jaccard similarity join, checked against a brute-force comparison of shingle sets."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stackwarden.llm.count_tree import CountTree, meets_jaccard_threshold
from stackwarden.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    count_similar_documents,
    find_near_duplicates,
    find_similar_pairs,
)
from stackwarden.llm.jaccard_blocks import (
    assign_blocks,
    assign_packed_blocks,
    build_ring_tiles,
    build_residual_tiles,
)
from stackwarden.llm.words import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    brute_force_components,
    edge_case_documents,
    with_conflicting_columns,
    words,
)
from tests.support import (
    assert_same_rows,
    finished_stages,
    make_dataframe,
    collect_sorted_rows,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")
TOKENS_SCHEMA = "node bigint, size bigint, token bigint"


def shingles(text: str, width: int = 5) -> frozenset:
    tokens = text.encode().lower().split()
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_clusters(texts: list[str], similarity: Similarity) -> list[tuple]:
    def is_similar(left: frozenset, right: frozenset) -> bool:
        return bool(left) and 100 * len(left & right) >= similarity.percent * len(
            left | right
        )

    sets = {n: shingles(text, similarity.width) for n, text in enumerate(texts)}
    return [
        (n, len(sets[n]), component_id)
        for n, component_id in brute_force_components(sets, is_similar).items()
    ]


def near_threshold_texts(seed: int) -> list[str]:
    """Generate chains of edited copies so that many pairs fall just above or below the threshold."""
    rng = random.Random(seed)
    shared_prefix = words(60, seed=99)
    texts = [words(count, count) for count in (1, 4, 5, 6, 9, 14, 30, 60, 120)]
    texts += [shared_prefix + words(rng.randint(1, 25), 100 + n) for n in range(40)]
    for _ in range(300):
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(variant), rng.randint(0, len(variant))])
            variant[pos : pos + rng.randrange(3)] = words(
                rng.randrange(3), rng.randrange(50)
            )
        texts.append(variant)
    rng.shuffle(texts)
    return [rng.choice([" ", "\n", " \t"]).join(text) for text in texts]


@pytest.mark.parametrize(
    "similarity",
    [
        Similarity(),
        Similarity(chunk_tokens=150),
        Similarity(width=2, percent=50, chunk_tokens=400),
        Similarity(width=1, percent=100),
    ],
)
def test_components_match_brute_force(scattered, similarity):
    texts = near_threshold_texts(seed=similarity.chunk_tokens)
    result_df = find_near_duplicates(
        documents(scattered, enumerate(texts)).repartition(7), similarity
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_clusters(
        texts, similarity
    )


def test_returns_each_similar_pair_of_distinct_texts_once(scattered):
    texts = near_threshold_texts(seed=1)
    sets = {texts.index(text): shingles(text) for text in texts if text}
    pairs = (
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in combinations(sets, 2)
    )
    result_df = find_similar_pairs(
        documents(scattered, enumerate(texts)), Similarity(chunk_tokens=900)
    )
    assert collect_sorted_rows(result_df) == [pair for pair in pairs if pair[2] >= 0.8]


def test_similar_document_counts_match_brute_force(scattered):
    rows = [*EDGE_CASE_ROWS, *enumerate(near_threshold_texts(seed=2), start=100)]
    sets = [shingles(row[1] or "") for row in rows]
    match_counts = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            match_counts.update([left, right])

    def get_text_id(index: int) -> int | None:
        duplicates = (
            [row for row in rows if row[1] == rows[index][1]]
            if sets[index]
            else [rows[index]]
        )
        return min((row[0] for row in duplicates if row[0] is not None), default=None)

    docs_df = with_conflicting_columns(documents(scattered, rows))
    actual = collect_sorted_rows(
        count_similar_documents(docs_df, Similarity(chunk_tokens=900))
    )
    assert_same_rows(
        actual,
        [(row[0], get_text_id(i), match_counts[i]) for i, row in enumerate(rows)],
    )
    assert count_similar_documents(documents(scattered, [])).isEmpty()


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    texts = [
        " ".join(map(str, range(n_shingles + 4))) for n_shingles in (16, 20, 25, 32)
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate([*texts, "É b", "é b", "é b", "é\vB"]))
    )
    assert [row[-1] for row in collect_sorted_rows(result_df, *RESULT_COLUMNS)] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        5,
    ]


def test_assigns_component_to_every_edge_case_row(spark):
    actual = collect_sorted_rows(
        find_near_duplicates(edge_case_documents(spark)),
        "doc_id",
        "component_id",
        "kept",
    )
    assert actual == [
        (None, None, True),
        (None, 8, False),
        *((n, n, True) for n in (-9, 1, 2, 3, 4)),
        (5, 4, False),
        (6, 6, True),
        (7, 6, False),
        *[(8, 8, True)] * 3,
    ]


def test_find_similar_pairs_handles_edge_case_rows_and_empty_input(spark):
    assert collect_sorted_rows(
        find_similar_pairs(edge_case_documents(spark)), "doc_id", "other_id"
    ) == [(4, 5), (6, 7)]
    assert find_similar_pairs(documents(spark, [])).isEmpty()


def test_keeps_one_unmodified_row_per_component(spark):
    docs_df = edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(deduped_df.collect()) < set(
        docs_df.collect()
    )
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        -9,
        1,
        2,
        3,
        4,
        6,
        8,
        8,
    ]


def test_count_tree_candidates_match_brute_force_overlap_bound():
    rng = np.random.default_rng(1)
    points = rng.poisson(2, (20, 24))[rng.integers(0, 20, 700)] + rng.poisson(
        0.2, (700, 24)
    )
    sizes = points.sum(axis=1)
    tree = CountTree(points, sizes)
    for probe in range(0, 300):
        tree.remove(probe)
        bounds = np.minimum(points, points[probe]).sum(axis=1)
        expected = np.flatnonzero(
            meets_jaccard_threshold(bounds, sizes + sizes[probe], 80)
        )
        actual = tree.candidates(points[probe], sizes[probe], 80)
        assert sorted(actual) == list(expected[expected > probe])


def test_ring_tiles_stay_small_with_linear_total_size_for_large_cluster(scattered):
    token_rows = [
        (node, 41, token) for node in range(900) for token in [*range(40), 1000 + node]
    ]
    tiles_df = build_ring_tiles(
        assign_blocks(
            make_dataframe(scattered, TOKENS_SCHEMA, token_rows),
            80,
            chunk_tokens=41 * 30,
        )
    )
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            tiles_df.groupBy("hub", "tile").count(), "count"
        )
    ]
    assert max(sizes) < 100 and sum(sizes) < 2.1 * 900


def test_shared_boilerplate_produces_no_blocks(scattered):
    unique_tokens = {
        node: range(100 * node + 100, 100 * node + 108) for node in range(200)
    }
    token_rows = [
        (node, 48, token)
        for node in unique_tokens
        for token in [*range(40), *unique_tokens[node]]
    ]
    assert assign_blocks(
        make_dataframe(scattered, TOKENS_SCHEMA, token_rows), 80, chunk_tokens=1000
    ).isEmpty()


def test_each_residual_node_shares_tile_with_every_block_member(scattered):
    schema = "hub bigint, node bigint, weight bigint, chunks bigint, chunk bigint, label bigint"
    rows = [(0, node, 10, 6, node % 6, node if node >= 40 else 0) for node in range(60)]
    node_tiles = {node: set() for node in range(60)}
    for node, tile in collect_sorted_rows(
        build_residual_tiles(make_dataframe(scattered, schema, rows), 100),
        "node",
        "tile",
    ):
        node_tiles[node].add(tile)
    assert all(
        node_tiles[residual] & node_tiles[member]
        for residual in range(40, 60)
        for member in range(60)
    )


def test_packed_and_exploded_tokens_produce_same_blocks(scattered):
    rng = random.Random(3)
    pools = [
        [rng.getrandbits(64) - 2**63 for _ in range(size)] for size in (8, 30, 30, 60)
    ]
    sets = [
        sorted([7, *rng.sample(pool, len(pool) - rng.randrange(8))])
        for pool in pools * 30
    ]
    sets += [sorted([*pool, rng.getrandbits(63)]) for pool in pools] + [[], [7]]
    token_rows = [
        (node, len(tokens), token)
        for node, tokens in enumerate(sets)
        for token in tokens
    ]
    packed_rows = [
        (node, np.array(tokens, np.int64).tobytes()) for node, tokens in enumerate(sets)
    ]
    result_df = assign_packed_blocks(
        make_dataframe(scattered, "node bigint, tokens binary", packed_rows), 80, 500
    )
    assert (
        collect_sorted_rows(result_df)
        == collect_sorted_rows(
            assign_blocks(make_dataframe(scattered, TOKENS_SCHEMA, token_rows), 80, 500)
        )
        != []
    )


def test_counts_shingles_without_shuffling_one_row_per_shingle(spark):
    originals = [" ".join(f"w{n}.{pos}" for pos in range(2004)) for n in range(40)]
    texts = originals + [f"{text} end" for text in originals[:4]]
    with finished_stages(spark) as stages:
        actual = collect_sorted_rows(
            find_near_duplicates(documents(spark, enumerate(texts))), *RESULT_COLUMNS
        )
    assert actual == brute_force_clusters(texts, Similarity())
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2000 * len(texts) / 5


def test_shuffles_only_candidate_texts(spark):
    rng = random.Random(1)
    originals = [
        " ".join(rng.randbytes(250).hex() for _ in range(100)) for _ in range(100)
    ]
    texts = [*originals, f"{originals[0]} end"]
    with finished_stages(spark) as stages:
        actual = collect_sorted_rows(
            find_near_duplicates(documents(spark, enumerate(texts))), *RESULT_COLUMNS
        )
    assert actual == brute_force_clusters(texts, Similarity())
    assert sum(stage.shuffleWriteBytes() for stage in stages) < sum(map(len, texts)) / 4


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_hashes_match_iff_words_match(width):
    # Synthetic words of every length, differing by one character at every position.
    word_variants = [
        "a" * pos + char + "a" * (length - pos)
        for length in range(42)
        for pos in range(length + 1)
        for char in "aAb\0\x08\x0e\x1f\x85éÉ"
    ]
    rng = random.Random(width)
    pieces = [*rng.sample(word_variants, 2), *" \t\n\v\f\r"]
    texts = [
        None,
        "",
        *word_variants,
        *("".join(rng.choices(pieces, k=n)) for n in range(200)),
    ]
    sets = shingle_sets(pa.array(["left out", *texts])[1:], width)

    actual = defaultdict(list)
    expected = defaultdict(list)
    for text_index, token in zip(sets.owners.tolist(), sets.tokens.tolist()):
        actual[token].append(text_index)
    for text_index, text in enumerate(texts):
        for shingle in shingles(text or "", width):
            expected[shingle].append(text_index)
    assert sorted(actual.values()) == sorted(expected.values())
