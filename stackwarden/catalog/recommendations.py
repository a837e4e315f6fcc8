"""Collection recommendations using collaborative filtering on subscriptions.

Subscribers are assigned to a few buckets (the `circle` column) by MinHash of their subscriptions,
so the more two subscribers overlap, the more often they share a bucket (Das et al., "Google News
personalization", 2007). A collection's score for a subscriber is its highest subscription rate in
any of their buckets. There are no pairwise comparisons of subscribers or collections, and the cost
is linear in the number of subscriptions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    sequence,
    when,
    xxhash64,
)

from stackwarden.catalog.model import Catalog
from stackwarden.codes import ResourceType
from stackwarden.operators.joins import salted_join, skew_join
from stackwarden.operators.ordered import number_rows
from stackwarden.workspace import materialize

# Pseudocount added to each bucket's size so that small buckets don't produce inflated scores.
_SHRINKAGE = 5


def get_subscription_pairs(catalog: Catalog) -> DataFrame:
    """Return distinct pairs of existing account and collection, with the min `subscription_id`."""
    links = catalog["subscription"]
    for kind in (ResourceType.EPERSON, ResourceType.COLLECTION):
        links = salted_join(
            links, catalog.existing(kind), kind.id_column, "subscription_id"
        )
    min_id = F.min("subscription_id").alias("subscription_id")
    return links.groupBy("eperson_id", "collection_id").agg(min_id)


def recommend_for_subscribers(
    subscriptions: DataFrame, top_k: int = 5, num_hashes: int = 16
) -> DataFrame:
    """Return each subscriber's `top_k` highest-scoring collections they don't yet subscribe to.

    For a subscriber with n subscriptions, a bucket's best candidates are within its first
    `top_k` + n ranks, so reading only those gives the same result as scoring every collection.
    """
    subscriptions = subscriptions.select("eperson_id", "collection_id")
    subscriptions = materialize(
        number_rows(subscriptions, ["eperson_id"], ["collection_id"], "nth")
    )
    bucket_subscriptions = materialize(
        skew_join(
            subscriptions, _assign_buckets(subscriptions, num_hashes), "eperson_id"
        )
    )

    row_num = col("nth")
    ranks = sequence(when(row_num == 1, 1).otherwise(row_num + top_k), row_num + top_k)
    candidate_ranks = bucket_subscriptions.select(
        "eperson_id", "circle", explode(ranks).alias("place")
    )
    scored = (
        salted_join(
            candidate_ranks,
            _rank_collections_by_bucket(bucket_subscriptions),
            ["circle", "place"],
            "eperson_id",
        )
        .groupBy("eperson_id", "collection_id")
        .agg(F.max("score").alias("score"))
        .join(subscriptions, ["eperson_id", "collection_id"], "left_anti")
    )
    # Spark applies this rank limit before the shuffle as well.
    rank_window = Window.partitionBy("eperson_id").orderBy(
        desc("score"), "collection_id"
    )
    ranked = scored.withColumn("rank_no", row_number().over(rank_window))
    return ranked.where(col("rank_no") <= top_k).select(
        "eperson_id", "rank_no", "collection_id", "score"
    )


def _assign_buckets(subscriptions: DataFrame, num_hashes: int) -> DataFrame:
    """Assign subscribers to MinHash buckets and return `eperson_id, circle`.

    A global bucket contains every subscriber and provides fallback recommendations.
    """
    minhashes = (
        min_by("collection_id", xxhash64(lit(seed), "collection_id")).cast("string")
        for seed in range(num_hashes)
    )
    buckets = array_distinct(array(lit("everyone"), *minhashes)).alias("circles")
    subscriber_buckets = subscriptions.groupBy("eperson_id").agg(buckets)
    return subscriber_buckets.select("eperson_id", explode("circles").alias("circle"))


def _rank_collections_by_bucket(bucket_subscriptions: DataFrame) -> DataFrame:
    """Rank each bucket's collections by popularity: `circle, place, collection_id, score`."""
    bucket_sizes = (
        bucket_subscriptions.where(col("nth") == 1)
        .groupBy("circle")
        .agg(count("*").alias("members"))
    )
    subscriber_counts = materialize(
        bucket_subscriptions.groupBy("circle", "collection_id").count()
    )
    joined = salted_join(subscriber_counts, bucket_sizes, "circle", "collection_id")
    score = col("count") / (col("members") + _SHRINKAGE)
    scored = joined.select("circle", "collection_id", score.alias("score"))
    return number_rows(scored, ["circle"], [desc("score"), "collection_id"], "place")
