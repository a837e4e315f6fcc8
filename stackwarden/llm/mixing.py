"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Spark aggregates token counts for each combination of the three dimensions. Iterative proportional
fitting (raking) then finds one factor per source, language and topic. A document's sampling
probability is the product of its three factors. Document text is never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    exp,
    get,
    least,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from stackwarden.llm.batches import make_text_udf
from stackwarden.llm.documents import doc_id, row_key, sanitize_text
from stackwarden.llm.words import hash_strings, split_words
from stackwarden.workspace import materialize, scratch_scope

Weights = Mapping[str | None, float]

DIMENSIONS = ("source", "lang", "topic")
KEYWORD_TOPICS = 8

_MIN_KEYWORD_LENGTH = 6
_MAX_ITERATIONS = 1_000
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Mixture:
    """Target distribution and token budget for mixture sampling.

    `targets` maps "source", "lang" or "topic" to the relative weights of its values. The `None` key
    covers null and all unlisted values as one group, which otherwise has zero weight. A dimension
    without targets uses its observed shares raised to `exponent`: 1 preserves the distribution and
    0 makes it uniform. In that case, values below `least_share` are pooled. The size of the fitted
    table is therefore bounded by these parameters, regardless of the corpus's cardinality.

    `budget` is the fraction of all tokens to keep. Sampling is without replacement: a value with
    fewer tokens than its target is kept in full, and the shortfall is redistributed to the others.
    If targets conflict, source targets take priority.

    `topic_column` is the column containing each document's topic. If unset, documents are bucketed
    into `KEYWORD_TOPICS` topics by a hash of their most frequent long word.
    """

    targets: Mapping[str, Weights] = field(default_factory=dict)
    budget: float = 0.6
    exponent: float = 0.5
    least_share: float = 0.002
    topic_column: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= 1 or self.least_share <= 0:
            raise ValueError(
                "The budget must be in (0, 1], and the least share above 0."
            )
        for dimension, weights in self.targets.items():
            if dimension not in DIMENSIONS or min(weights.values(), default=0) < 0:
                raise ValueError(
                    f"Targets need one of {DIMENSIONS} and weights of 0 or more."
                )


def compute_sampling_decisions(
    docs: DataFrame, config: Mixture = Mixture()
) -> DataFrame:
    """Return `doc_id, source, lang, topic, n_tokens, probability, kept` for every row.

    Tokens are words. A text with no words adds nothing to the totals but is sampled at its
    stratum's rate. Sampling uses a hash of the seed, id and text, so it is deterministic across
    task retries and duplicate rows get the same decision.

    A null source, language or topic is grouped with the unlisted values. Null text is treated as
    empty, and long text is never truncated. Extra columns are ignored, and empty input returns no
    rows.
    """
    strata = materialize(_assign_strata(docs, config, doc_id()))
    with_probability = strata.withColumn(
        "probability", _calibrate_sampling_probability(strata, config)
    )
    return with_probability.withColumn("kept", col("draw") < col("probability")).drop(
        "draw"
    )


def sample_mixture(docs: DataFrame, config: Mixture = Mixture()) -> DataFrame:
    """Return the rows of `docs` selected by `compute_sampling_decisions`."""
    with scratch_scope(docs.sparkSession):
        probability = _calibrate_sampling_probability(
            materialize(_assign_strata(docs, config, doc_id())), config
        )
    strata = _assign_strata(docs, config, struct("*").alias("row"))
    return strata.where(col("draw") < probability).select("row.*")


def fit_raking_factors(
    codes: Sequence[np.ndarray], tokens: np.ndarray, targets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Fit log factors for each dimension's values so that the sampled marginals match `targets`.

    Cell `i` has `tokens[i]` tokens and the value `codes[d][i]` in dimension `d`. Its sampling rate
    is the product of its factors, capped at 1. The first dimension is adjusted last. Conflicting
    targets make the factors diverge, so they are kept in log space for numerical stability.
    """
    log_factors = [np.zeros(len(target)) for target in targets]
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for code, target, log_factor in reversed(
            list(zip(codes, targets, log_factors))
        ):
            rates = np.exp(
                np.minimum(
                    sum(logs[indices] for logs, indices in zip(log_factors, codes)), 0
                )
            )
            marginal = np.bincount(code, tokens * rates, minlength=len(target))
            log_factor += np.log(
                np.divide(
                    target, marginal, out=np.ones(len(target)), where=marginal > 0
                )
            )
            max_error = max(max_error, np.abs(marginal - target).max())
        if max_error <= _TOLERANCE * tokens.sum():
            break
    return log_factors


def _assign_strata(docs: DataFrame, config: Mixture, passthrough: Column) -> DataFrame:
    profile = make_text_udf(_profile_texts, "n_tokens bigint, topic bigint")(
        sanitize_text()
    )
    topic = col(config.topic_column) if config.topic_column else profile["topic"]
    sample_hash = shiftrightunsigned(
        xxhash64(lit("mixture"), lit(config.seed), row_key()), 11
    )
    return docs.select(
        passthrough,
        col("source").cast("string").alias("source"),
        col("lang").cast("string").alias("lang"),
        topic.cast("string").alias("topic"),
        profile["n_tokens"].alias("n_tokens"),
        (sample_hash / 2**53).alias("draw"),
    )


def _calibrate_sampling_probability(strata: DataFrame, config: Mixture) -> Column:
    """Return the sampling probability as a column expression over source, language and topic."""
    codes, weights = [], []
    for dimension in DIMENSIONS:
        targets = config.targets.get(dimension) or _default_target_weights(
            strata, dimension, config
        )
        categories = sorted(value for value in targets if value is not None)
        position = array_position(lit(categories).cast("array<string>"), col(dimension))
        codes.append(zeroifnull(position).cast("int"))
        weights.append(
            np.array([targets.get(value, 0.0) for value in [None, *categories]], float)
        )

    cells = (
        strata.groupBy(*codes)
        .agg(F.sum("n_tokens"))
        .toDF(*DIMENSIONS, "tokens")
        .toArrow()
    )
    cells = cells.sort_by([(dimension, "ascending") for dimension in DIMENSIONS])
    *cell_codes, tokens = (column.to_numpy() for column in cells.columns)
    eligible_tokens = tokens * math.prod(
        weight[code] > 0 for weight, code in zip(weights, cell_codes)
    )
    target_tokens = [
        _allocate_budget(
            config.budget * tokens.sum(),
            weight,
            np.bincount(code, eligible_tokens, len(weight)),
        )
        for weight, code in zip(weights, cell_codes)
    ]
    log_factors = [
        get(lit(np.where(weight > 0, log_factor, -np.inf).tolist()), code)
        for log_factor, weight, code in zip(
            fit_raking_factors(cell_codes, eligible_tokens, target_tokens),
            weights,
            codes,
        )
    ]
    return exp(least(sum(log_factors), lit(0.0)))


def _default_target_weights(
    strata: DataFrame, dimension: str, config: Mixture
) -> Weights:
    """Derive target weights from token counts, collecting at most `1 / least_share` values."""
    total = strata.agg(zeroifnull(F.sum("n_tokens"))).first()[0]
    totals = strata.groupBy(dimension).agg(F.sum("n_tokens").alias("tokens")).dropna()
    tokens = dict(totals.where(col("tokens") > config.least_share * total).collect())
    tokens[None] = total - sum(tokens.values())
    return {value: max(count, 1) ** config.exponent for value, count in tokens.items()}


def _allocate_budget(
    budget: float, weights: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Allocate the budget by weight, redistributing any amount that exceeds a value's capacity."""
    allocations = np.zeros(len(weights))
    nonzero = np.flatnonzero(weights)
    allocation_order = nonzero[np.argsort(capacity[nonzero] / weights[nonzero])]
    remaining_weights = np.cumsum(weights[allocation_order][::-1])[::-1]
    for index, remaining_weight in zip(allocation_order, remaining_weights):
        allocations[index] = min(
            capacity[index], budget * weights[index] / remaining_weight
        )
        budget -= allocations[index]
    return allocations


def _profile_texts(texts: pa.Array) -> pa.Array:
    """Return each text's word count and keyword topic. The topic is null if it has no long word."""
    words = split_words(texts)
    vocabulary = pc.utf8_lower(pc.utf8_trim(words.spellings, ".,;:!?\"'()"))
    is_long = (pc.utf8_length(vocabulary).to_numpy() >= _MIN_KEYWORD_LENGTH)[
        words.codes
    ]
    hashes = (hash_strings(vocabulary) >> np.uint64(32)).view(np.int64)
    text_word_keys = words.owners[is_long] << 32 | hashes[words.codes[is_long]]
    unique_keys, counts = np.unique(text_word_keys, return_counts=True)
    keyword = np.zeros(len(texts), np.int64)
    np.maximum.at(keyword, unique_keys >> 32, counts << 32 | unique_keys & 0xFFFFFFFF)
    topics = pa.array(keyword % KEYWORD_TOPICS, mask=keyword == 0)
    return pa.StructArray.from_arrays([words.counts, topics], ["n_tokens", "topic"])
