"""Tests for data mixing: expected and sampled token counts must meet all targets simultaneously."""

import random
from collections import Counter

import numpy as np
import pytest

from stackwarden.llm.mixing import (
    Mixture,
    compute_sampling_decisions,
    fit_raking_factors,
    sample_mixture,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
)
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows


@pytest.fixture(scope="module")
def lopsided(spark):
    """Create a corpus skewed toward one source, with language and text length varying by source."""
    rng = random.Random(1)
    rows = []
    for doc_id in range(12_000):
        source = rng.choices(["web", "books", "wiki", None], [12, 3, 4, 1])[0]
        lang = rng.choices(["en", "de"], [4 if source == "web" else 1, 1])[0]
        text = "word " * rng.randint(1, 40 if source == "books" else 20)
        rows.append(
            (doc_id, text, lang, source, None, rng.choice(["art", "art", "law"]))
        )
    return make_dataframe(spark, f"{DOCUMENTS_SCHEMA}, subject string", rows)


def count_tokens_by(rows, dimension: str, weight_column: str | None = None) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * (
            row[weight_column] if weight_column else 1
        )
    return totals


def test_sample_matches_all_three_target_marginals(lopsided):
    targets = {
        "source": {"web": 0.3, "books": 0.4, "wiki": 0.3},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"art": 0.55, "law": 0.45},
    }
    mixture = Mixture(targets, budget=0.3, topic_column="subject")
    rows = compute_sampling_decisions(lopsided, mixture).collect()
    budget = 0.3 * sum(row.n_tokens for row in rows)
    for dimension, shares in targets.items():
        expected = {value: share * budget for value, share in shares.items()}
        assert +count_tokens_by(rows, dimension, "probability") == pytest.approx(
            expected
        )
        assert +count_tokens_by(rows, dimension, "kept") == pytest.approx(
            expected, rel=0.1
        )
    sample_df = sample_mixture(lopsided.repartition(5), mixture)
    assert_same_rows(
        collect_sorted_rows(sample_df, "doc_id"),
        [(row.doc_id,) for row in rows if row.kept],
    )


def test_undersized_source_is_fully_sampled_and_shortfall_is_redistributed(lopsided):
    mixture = Mixture({"source": {"wiki": 9, None: 1}}, budget=0.5, exponent=1)
    rows = compute_sampling_decisions(lopsided, mixture).collect()
    available = count_tokens_by(rows, "source")
    allocated = count_tokens_by(rows, "source", "probability")
    assert allocated["wiki"] == pytest.approx(available["wiki"])
    assert allocated.total() == pytest.approx(available.total() / 2)


def test_default_targets_apply_square_root_smoothing(lopsided):
    rows = compute_sampling_decisions(lopsided, Mixture(budget=0.2)).collect()
    for dimension in ("source", "lang"):
        available, allocated = count_tokens_by(rows, dimension), count_tokens_by(
            rows, dimension, "probability"
        )
        ratios = [allocated[value] / available[value] ** 0.5 for value in available]
        assert ratios == pytest.approx([ratios[0]] * len(ratios))


def test_source_takes_precedence_when_targets_conflict():
    codes = [np.array([0, 1])] * 2
    tokens = np.array([100.0, 100.0])
    source_factors, lang_factors = fit_raking_factors(
        codes, tokens, [np.array([10.0, 40.0]), np.array([40.0, 10.0])]
    )
    assert tokens * np.exp(source_factors + lang_factors) == pytest.approx([10, 40])


def test_documents_with_same_keyword_share_topic(spark):
    texts = ["Harbors, a harbors. of orchard", "HARBORS", "a b c"]
    topics = collect_sorted_rows(
        compute_sampling_decisions(documents(spark, enumerate(texts))),
        "doc_id",
        "topic",
    )
    assert topics[0][1] == topics[1][1] is not topics[2][1] is None


def test_edge_case_rows_are_sampled_and_passed_through_unchanged(spark):
    docs_df = edge_case_documents(spark)
    rows = compute_sampling_decisions(docs_df).collect()
    expected_counts = [(row[0], len((row[1] or "").split())) for row in EDGE_CASE_ROWS]
    assert_same_rows(((row.doc_id, row.n_tokens) for row in rows), expected_counts)
    assert all(0 <= row.probability <= 1 for row in rows)
    full_sample_df = sample_mixture(docs_df, Mixture(budget=1))
    assert (
        full_sample_df.dtypes == docs_df.dtypes
        and full_sample_df.collect() == docs_df.collect()
    )


@pytest.mark.parametrize(
    "options",
    [{"budget": 0}, {"targets": {"color": {}}}, {"targets": {"lang": {"en": -1}}}],
)
def test_rejects_invalid_mixture_config(options):
    with pytest.raises(ValueError):
        Mixture(**options)
