"""Jobs that audit the catalog and suggest improvements."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stackwarden.catalog import (
    integrity,
    quality,
    recommendations,
    relations,
    work_types,
)
from stackwarden.catalog.reconciliation import find_layout_differences
from stackwarden.plans import site
from stackwarden.plans.common import job, open_catalog, publish_table
from stackwarden.workspace import materialize


@job()
def catalog_integrity_audit(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Count null and dangling foreign keys, and write the dangling ones to a quarantine table."""
    catalog = open_catalog(spark, data_dir)
    ref_counts = materialize(integrity.count_references(catalog))
    publish_table(
        integrity.find_dangling_references(catalog, ref_counts),
        out,
        integrity.QUARANTINE,
    )
    return integrity.summarize_integrity(ref_counts)


@job()
def ambiguous_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources whose multiple titles, handles, names or parents would fail strict reports."""
    return quality.find_ambiguous_lookups(open_catalog(spark, data_dir))


@job()
def layout_reconciliation(
    spark: SparkSession, data_dir: str, *, as_of: datetime = site.AS_OF
) -> DataFrame:
    """List mismatches in names and item access between the legacy and current layouts."""
    return find_layout_differences(open_catalog(spark, data_dir), as_of)


@job()
def metadata_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each collection's published items have the fields used in reports."""
    return quality.compute_metadata_completeness(open_catalog(spark, data_dir))


@job()
def contributor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of author and advisor names with an edit distance of one."""
    return quality.find_contributor_name_variants(open_catalog(spark, data_dir))


@job()
def field_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each metadata field's row count and approximate distinct values and resources."""
    return quality.estimate_field_cardinality(open_catalog(spark, data_dir))


@job()
def related_item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items that are connected by references to one another."""
    return relations.cluster_related_items(open_catalog(spark, data_dir))


@job()
def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each superseded item to its current version and detect replacement cycles."""
    return relations.resolve_replacement_chains(open_catalog(spark, data_dir))


@job()
def item_type_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    hold_out_every: int = 5,
    out: str | None = None
) -> DataFrame:
    """Train a work type classifier on titles, save it and predict types for unlabeled items.

    Items whose id is a multiple of `hold_out_every` are held out from training. Their predictions
    are returned alongside their actual labels for evaluation. Set it to 0 to disable the holdout.
    """
    tokens = materialize(work_types.tokenize_titles(open_catalog(spark, data_dir)))
    is_training = col("label").isNotNull() & ~_is_held_out("item_id", hold_out_every)
    model = publish_table(
        work_types.train(tokens.where(is_training)), out, work_types.MODEL
    )
    return work_types.predict_work_types(tokens.where(~is_training), model)


@job()
def subscription_recommendations(
    spark: SparkSession, data_dir: str, *, top: int = 5, hold_out_every: int = 5
) -> DataFrame:
    """Recommend collections to subscribers using collaborative filtering.

    Subscriptions whose id is a multiple of `hold_out_every` are held out from training so they can
    be used to measure recall. Set it to 0 to disable the holdout.
    """
    pairs = recommendations.get_subscription_pairs(open_catalog(spark, data_dir))
    training_pairs = pairs.where(~_is_held_out("subscription_id", hold_out_every))
    return recommendations.recommend_for_subscribers(training_pairs, top)


def _is_held_out(id_column: str, modulus: int) -> Column:
    return col(id_column) % modulus == 0 if modulus else lit(False)
