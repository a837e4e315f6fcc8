"""Tests that heavily duplicated rows neither change results nor cause partition skew."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from stackwarden.llm.documents import (
    filter_by_verdicts,
    filter_by_row_keys,
    row_key,
    deduplicate_by_row_key,
)
from stackwarden.llm.exact_dedup import drop_exact_duplicates
from stackwarden.llm.jaccard import drop_near_duplicates, find_near_duplicates
from stackwarden.llm.quality import train_quality_model
from stackwarden.workspace import materialize
from tests.llm.corpus import documents, random_text
from tests.support import (
    assert_same_rows,
    finished_stages,
    make_dataframe,
    collect_sorted_rows,
)


def test_deduplicates_map_side_and_shuffles_texts_once(scattered):
    docs_df = documents(scattered, [(None, "a b")] * 500 + [(1, "a b")]).select(
        row_key(), "text"
    )
    keys_df = documents(scattered, [(None, "a b")]).select(row_key())
    result_df = deduplicate_by_row_key(docs_df).join(keys_df, "row_key").select("text")
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and plan.index("Exchange") < plan.index(
        ", Partial"
    )
    assert collect_sorted_rows(result_df) == [("a b",)]


def test_filtering_by_materialized_keys_shuffles_texts_once(scattered):
    docs_df = materialize(
        documents(scattered, [(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")])
    )
    filtered_df = filter_by_row_keys(
        docs_df, materialize(docs_df.where("text = 'a b'").select(row_key()))
    )
    assert (
        filtered_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, "a b"),
        (1, "a b"),
    ]


@pytest.mark.parametrize("drop_copies", [drop_exact_duplicates, drop_near_duplicates])
def test_keeps_unique_rows_without_shuffling_them(spark, drop_copies):
    rng = np.random.default_rng(1)
    rows = [
        (n, random_text(20, n % 98), "en", rng.bytes(25_000).hex()) for n in range(100)
    ]
    docs_df = materialize(documents(spark, rows))
    with finished_stages(spark) as stages:
        deduped_rows = collect_sorted_rows(
            drop_copies(docs_df), "doc_id", "text", "lang", "source"
        )
    assert len({row[1] for row in deduped_rows}) == len(deduped_rows) == 98 and set(
        deduped_rows
    ) < set(rows)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 50_000 * len(rows) / 5


@pytest.mark.parametrize("filter_words", [1, 4, 1 << 18])
def test_saturated_key_filter_does_not_change_results(
    scattered, monkeypatch, filter_words
):
    monkeypatch.setattr("stackwarden.llm.documents._FILTER_WORDS", filter_words)
    rows = [
        (n if n % 7 else None, f"{n} {'stays' if n % 3 else 'goes'}")
        for n in range(600)
    ]
    docs_df = documents(scattered, rows + rows[:40] * 2)
    verdicts_df = docs_df.select(row_key(), col("text").endswith("stays").alias("kept"))
    actual = collect_sorted_rows(
        filter_by_verdicts(docs_df, verdicts_df), "doc_id", "text"
    )
    assert_same_rows(actual, [row for row in rows if row[1].endswith("stays")])


def test_null_id_duplicates_share_component_with_their_near_duplicate(scattered):
    text = random_text(60, 1)
    docs_df = documents(
        scattered, [(None, text)] * 500 + [(4, f"{text} end"), (2, random_text(60, 2))]
    )
    counts_df = find_near_duplicates(docs_df).groupBy("doc_id", "component_id").count()
    assert collect_sorted_rows(counts_df) == [(None, 4, 500), (2, 2, 1), (4, 4, 1)]


def test_training_ignores_duplicate_examples(scattered):
    rows = [
        (n, random_text(20, n).upper() if n % 2 else random_text(20, n))
        for n in range(12)
    ]
    labels_df = make_dataframe(
        scattered, "doc_id bigint, quality int", [(n, 1 - n % 2) for n, _ in rows]
    )
    baseline_weights, weights_with_duplicates = (
        train_quality_model(
            documents(scattered, training_rows), labels_df, examples_per_task=6
        ).weights
        for training_rows in (rows, rows + rows[:1] * 500)
    )
    assert baseline_weights.any() and np.allclose(
        baseline_weights, weights_with_duplicates
    )
