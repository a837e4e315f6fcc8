"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Each word has two representations: its lowercase form and its word shape (casing, leading and
trailing punctuation, and whether it repeats the previous word). Shapes let the model generalize
from a few examples of all-caps text, tables or keyword stuffing to any vocabulary. The features
are the unigrams and bigrams of both representations, hashed into a fixed-size feature space.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from stackwarden.llm.batches import broadcast, compute_slice_ranges, make_text_udf
from stackwarden.llm.documents import doc_id, sanitize_text
from stackwarden.llm.words import hash_strings, mix_hashes, split_words
from stackwarden.workspace import materialize, scratch_scope

FEATURE_BITS = 20
MAX_EXAMPLES = 24_000
EXAMPLES_PER_TASK = 4_000
THRESHOLD = 0.3

_INTERCEPT_INDEX = 1 << FEATURE_BITS
_NUM_WEIGHTS = _INTERCEPT_INDEX + 1


class _SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class Example(NamedTuple):
    """A sparse feature vector and its label, 0 or 1."""

    columns: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013)."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.1
    epochs: int = 4

    def fit(self, examples: Sequence[Example], num_weights: int) -> np.ndarray:
        """Return the weights after `epochs` passes, each in a deterministic shuffled order."""
        grad_sums = np.zeros(num_weights)
        sq_grad_sums = np.zeros(num_weights)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                columns, values, label = examples[i]
                old_sq_sums = sq_grad_sums[columns]
                weights = self._leader(grad_sums[columns], old_sq_sums)
                gradient = (_sigmoid((weights * values).sum()) - label) * values
                sq_grad_sums[columns] = new_sq_sums = old_sq_sums + gradient**2
                grad_sums[columns] += (
                    gradient
                    - weights
                    * (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                )
        return self._leader(grad_sums, sq_grad_sums)

    def _leader(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Return the weights minimizing the cumulative regularized loss; L1 keeps them sparse."""
        soft_thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """One weight per hashed feature, followed by the intercept: 8 MB regardless of corpus size."""

    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1. Texts without words use only the intercept."""
        rows, columns, values = _extract_features(texts)
        dot_products = np.bincount(
            rows, self.weights[columns] * values, minlength=len(texts)
        )
        return _sigmoid(dot_products + self.weights[_INTERCEPT_INDEX])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    examples_per_task: int = EXAMPLES_PER_TASK,
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model on `labels (doc_id, quality)`, where 1 is good and 0 is bad.

    At most `max_examples` labeled ids are sampled by hash. They are partitioned across tasks that
    each run FTRL, and the tasks' weights are averaged. Null ids, invalid labels and ids with
    conflicting labels are ignored. An id with several texts is deduplicated to its maximum text.
    With no training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .where(col("label") == col("highest"))
    )
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
        )
        num_tasks = max(math.ceil(sample.count() / examples_per_task), 1)
        examples = (
            docs.select(doc_id(), sanitize_text())
            .join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .withColumn("task", pmod(F.hash("doc_id"), lit(num_tasks)))
            .repartitionById(num_tasks, "task")
        )
        task_weights = examples.groupBy("task").applyInArrow(
            lambda table: _fit_partition(table, optimizer), "feature int, weight double"
        )
        totals = (
            task_weights.groupBy("feature").agg(F.sum("weight"), count("*")).toArrow()
        )

    features, weight_sums, model_counts = (
        column.to_numpy() for column in totals.columns
    )
    weights = np.zeros(_NUM_WEIGHTS)
    weights[features] = weight_sums / model_counts.max(initial=1)
    return QualityModel(weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id, score, predicted` for every row; `predicted` is 1 if `score >= threshold`.

    The score depends only on the text. Null and duplicate ids are passed through unchanged.

    Null and empty texts are scored by the intercept, and long texts are not truncated. Other
    columns are ignored, and empty input returns no rows.
    """
    scored = docs.select(doc_id(), _score(docs.sparkSession, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, preserving duplicates."""
    return docs.where(_score(docs.sparkSession, model) >= threshold)


def _score(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = broadcast(spark, model)
    score_udf = make_text_udf(
        lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )
    return score_udf(sanitize_text())


def _fit_partition(table: pa.Table, optimizer: Ftrl) -> pa.Table:
    """Return the nonzero weights and the intercept, always emitted so models can be counted."""
    weights = optimizer.fit(list(_iter_examples(table.sort_by("doc_id"))), _NUM_WEIGHTS)
    indices = np.append(
        np.flatnonzero(weights[:_INTERCEPT_INDEX]), _INTERCEPT_INDEX
    ).astype(np.int32)
    return pa.table({"feature": indices, "weight": weights[indices]})


def _iter_examples(table: pa.Table) -> Iterator[Example]:
    texts = table["text"].combine_chunks()
    labels = table["label"].to_pylist()
    for batch_slice in compute_slice_ranges(texts):
        rows, columns, values = _extract_features(texts[batch_slice])
        offsets = np.searchsorted(rows, np.arange(len(labels[batch_slice]) + 1))
        for label, (start, end) in zip(labels[batch_slice], pairwise(offsets)):
            yield Example(
                np.append(columns[start:end], _INTERCEPT_INDEX).astype(np.int32),
                np.append(values[start:end], 1).astype(np.float32),
                label,
            )


def _extract_features(texts: pa.Array) -> _SparseFeatures:
    """Extract hashed n-gram features, length-normalized as sqrt(n-gram count / word count)."""
    words = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.spellings))[words.codes]
    has_previous = np.diff(words.owners, prepend=-1) == 0
    is_repeat = has_previous & (word_hashes == np.roll(word_hashes, 1))
    shape_hashes = mix_hashes(_word_shapes(words.spellings)[words.codes] + is_repeat)

    row_bits = words.owners << FEATURE_BITS
    entries = []
    for unigrams in (word_hashes, shape_hashes):
        bigrams = mix_hashes(mix_hashes(np.roll(unigrams, 1)) * has_previous + unigrams)
        for hashes in (unigrams, bigrams):
            entries.append(
                row_bits | (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
            )
    flat_indices, counts = np.unique(np.concatenate(entries), return_counts=True)
    rows = flat_indices >> FEATURE_BITS
    return _SparseFeatures(
        rows,
        flat_indices & (_INTERCEPT_INDEX - 1),
        np.sqrt(counts / words.counts[rows]),
    )


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    shapes = np.ones(len(vocabulary), np.uint64)
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_digit,
    ):
        shapes = mix_hashes(shapes) + predicate(vocabulary).to_numpy(
            zero_copy_only=False
        )
    for start, stop in ((0, 1), (-1, None)):
        edge_chars = pc.utf8_slice_codeunits(vocabulary, start, stop)
        punctuation = pc.if_else(
            pc.utf8_is_alnum(edge_chars), "", edge_chars
        ).dictionary_encode()
        shapes = (
            mix_hashes(shapes)
            + hash_strings(punctuation.dictionary)[punctuation.indices.to_numpy()]
        )
    return shapes


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
