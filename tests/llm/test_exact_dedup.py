"""Tests for exact deduplication, checked against grouping the texts in a dictionary."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from stackwarden.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpus import documents, edge_case_documents
from tests.support import collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: (length(text) % 2).cast("string")]
)
def test_groups_by_content_despite_hash_collisions(scattered, digest):
    rng = random.Random(1)
    other_texts = ["hot ", "HÖT", "höt", "", None, *(f"Text {n}" for n in range(300))]
    texts = [
        rng.choice(["hot", "HoT"] if n % 3 == 0 else other_texts) for n in range(2000)
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)

    result_df = find_exact_duplicates(
        documents(scattered, enumerate(texts)).repartition(13), digest=digest
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    )


def test_assigns_duplicate_group_to_every_edge_case_row(spark):
    assert collect_sorted_rows(
        find_exact_duplicates(edge_case_documents(spark)), *RESULT_COLUMNS
    ) == [
        (None, None, 1, True),
        (None, 8, 2, False),
        (-9, -9, 1, True),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 7, 1, True),
        *[(8, 8, 2, True)] * 3,
    ]


def test_keeps_one_unmodified_row_per_group(spark):
    docs_df = edge_case_documents(spark)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(deduped_df.collect()) < set(
        docs_df.collect()
    )
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        -9,
        2,
        3,
        5,
        6,
        7,
        8,
        8,
    ]


def test_deduplicates_case_variants_with_same_id(spark):
    assert drop_exact_duplicates(documents(spark, [(1, "a"), (1, "A")])).count() == 1
