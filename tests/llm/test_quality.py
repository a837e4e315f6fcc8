"""Tests for the quality classifier, using synthetic high- and low-quality text."""

import math
import random

import numpy as np
import pytest

from stackwarden.llm.quality import (
    Example,
    Ftrl,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edge_case_documents, words
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def labeled_text(doc_id: int) -> tuple[str, int]:
    """Return (text, label). Every third text is low quality: all caps, keyword-stuffed, or differing only in bigrams."""
    base_words = words(20 + doc_id % 50, doc_id)
    if doc_id % 3:
        return (
            " ".join(base_words[:9] + ["now", "we", "buy", "it"] * 3 + base_words[9:]),
            1,
        )
    low_quality_variants = [
        [f"{word.upper()}!!" for word in base_words],
        [word for word in base_words[:4] for _ in range(12)],
        base_words[:9] + ["we", "buy", "now", "it"] * 3 + base_words[9:],
    ]
    return " ".join(low_quality_variants[doc_id // 3 % 3]), 0


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(n, labeled_text(n)[0]) for n in range(1200)])


@pytest.fixture(scope="module")
def labels(spark):
    return make_dataframe(
        spark, LABELS_SCHEMA, [(n, labeled_text(n)[1]) for n in range(900)]
    )


@pytest.fixture(scope="module")
def model(corpus, labels):
    return train_quality_model(corpus, labels, max_examples=800, examples_per_task=300)


def test_classifies_held_out_texts(corpus, model):
    held_out = collect_sorted_rows(
        score_quality(corpus.where("doc_id >= 900"), model), "doc_id", "predicted"
    )
    assert (
        sum(predicted == labeled_text(doc_id)[1] for doc_id, predicted in held_out)
        >= 0.98 * 300
    )
    filtered_df = drop_low_quality(corpus.where("doc_id >= 900"), model)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, predicted in held_out if predicted
    ]


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    corpus, labels, model
):
    invalid_labels = [(None, 1), (1000, None), (1001, 7), (1002, 0), (1002, 1)]
    noisy_labels_df = labels.union(labels).union(
        make_dataframe(labels.sparkSession, LABELS_SCHEMA, invalid_labels)
    )
    retrained_model = train_quality_model(
        corpus.union(corpus).repartition(7),
        noisy_labels_df,
        max_examples=800,
        examples_per_task=300,
    )
    assert np.allclose(retrained_model.weights, model.weights)


def test_ftrl_matches_published_update_rule():
    rng = random.Random(1)
    optimizer = Ftrl(l1=0.3, epochs=1)
    examples = [
        Example(
            np.array(rng.sample(range(30), 3)),
            np.array([1.0, 0.5, 2.0]),
            rng.randrange(2),
        )
        for _ in range(60)
    ]
    z, n = [0.0] * 30, [0.0] * 30

    def compute_weight(i: int) -> float:
        if abs(z[i]) <= optimizer.l1:
            return 0.0
        denominator = (
            optimizer.beta + math.sqrt(n[i])
        ) / optimizer.alpha + optimizer.l2
        return -(z[i] - math.copysign(optimizer.l1, z[i])) / denominator

    for example_index in np.random.default_rng(0).permutation(60):
        columns, values, label = examples[example_index]
        predicted = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(columns, values)))
        )
        for i, x in zip(columns, values):
            g = (predicted - label) * x
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / optimizer.alpha * compute_weight(i)
            n[i] += g * g
    expected = [compute_weight(i) for i in range(30)]
    assert optimizer.fit(examples, 30) == pytest.approx(expected) and 0.0 in expected


def test_edge_case_rows_are_scored_and_passed_through_unchanged(spark, model):
    docs_df = edge_case_documents(spark)
    scores = collect_sorted_rows(score_quality(docs_df, model), "doc_id", "score")
    assert_same_rows((row[:1] for row in scores), (row[:1] for row in EDGE_CASE_ROWS))
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2] == dict(scores)[3]
    assert drop_low_quality(docs_df, model, threshold=0).collect() == docs_df.collect()


def test_model_without_labels_scores_every_text_one_half(spark, corpus):
    untrained_model = train_quality_model(
        corpus, make_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert set(
        collect_sorted_rows(
            score_quality(corpus, untrained_model), "score", "predicted"
        )
    ) == {(0.5, 1)}
