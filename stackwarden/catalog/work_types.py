"""Predict an item's work type from its title using weighted token voting.

Each token votes for the label it is most informative about. Tokens that are equally common across
labels get a weight near zero. The model is a table with one row per token, so neither vocabulary
nor labels need to fit on one machine, and scoring cost scales with token count, not label count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
    try_divide,
    when,
)

from stackwarden.catalog.metadata import (
    WORK_TYPE,
    get_resource_titles,
    get_resource_values,
)
from stackwarden.catalog.model import Catalog
from stackwarden.codes import ResourceType
from stackwarden.functions.text import is_not_blank
from stackwarden.operators.joins import lookup, salted_join, with_group_totals
from stackwarden.sinks.store import Table
from stackwarden.workspace import materialize

MODEL = Table("model", "word string, label string, weight double, share double")

# Sentinel token added to every title. It maps to the most frequent label, which is the fallback
# prediction when no real token supports another label.
_PRIOR_TOKEN = ""


def tokenize_titles(catalog: Catalog) -> DataFrame:
    """Return `item_id, word, label` for each item's distinct title tokens. `label` is nullable."""
    tokens = regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    labels = get_resource_values(catalog, ResourceType.ITEM, WORK_TYPE, "label").where(
        is_not_blank("label")
    )
    titles = get_resource_titles(catalog, ResourceType.ITEM).where(
        is_not_blank("title")
    )
    return (
        lookup(titles, "item_id", labels)
        .select(
            "item_id",
            explode(array_append(tokens, _PRIOR_TOKEN)).alias("word"),
            "label",
        )
        .distinct()
    )


def train(tokens: DataFrame, smoothing: float = 2.0) -> DataFrame:
    """Train the model on labeled rows from `tokenize_titles`.

    `share` is P(label | token), smoothed toward the label's prior with a pseudocount of
    `smoothing`. `weight` is the label's term in the KL divergence between the two distributions.
    """
    counts = materialize(tokens.groupBy("word", "label").agg(count("*").alias("uses")))
    counts = materialize(
        with_group_totals(counts, "word", "label", titles=(F.sum, "uses"))
    )
    uses = col("uses")
    titles = col("titles")
    prior = col("prior")
    is_word = col("word") != _PRIOR_TOKEN
    priors = counts.where(~is_word).select("label", (uses / titles).alias("prior"))
    share = (uses + smoothing * prior) / (titles + smoothing)
    weight = when(is_word, share * log(share / prior)).otherwise(0.0)
    vote = struct(weight.alias("weight"), share.alias("share"), "label")
    return (
        salted_join(counts, priors, "label", "word")
        .groupBy("word")
        .agg(F.max(vote).alias("vote"))
        .select("word", "vote.*")
    )


def predict_work_types(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """Return `item_id, actual_type, suggested_type, confidence` per item from `tokenize_titles`.

    Confidence is the highest `share` among the tokens voting for the predicted label, multiplied
    by that label's fraction of the total vote weight.
    """
    votes = salted_join(
        tokens.withColumnRenamed("label", "actual_type"), model, "word", "item_id"
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    score = F.sum(col("weight").cast("decimal(9, 6)")).alias("score")
    best = F.max(struct("score", "share", "label")).alias("best")
    vote_fraction = coalesce(
        try_divide("best.score", "turnout").cast("double"), lit(1.0)
    )
    return (
        votes.groupBy("item_id", "actual_type", "label")
        .agg(score, F.max("share").alias("share"))
        .groupBy("item_id", "actual_type")
        .agg(best, F.sum("score").alias("turnout"))
        .select(
            "item_id", "actual_type", "best.label", col("best.share") * vote_fraction
        )
        .toDF("item_id", "actual_type", "suggested_type", "confidence")
    )
