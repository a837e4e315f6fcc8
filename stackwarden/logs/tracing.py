"""Trace bitstreams back to their bundle, item and handle URL.

Deleting a bitstream removes its links from the catalog, so its lineage has to come from the logs.
Events are first aggregated into one summary row per bitstream and per bundle. Summaries from
different batches merge by taking the max of each column, so a stream can update them incrementally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    to_date,
    when,
)

from stackwarden.catalog.handles import URL_PREFIX, attach_handles
from stackwarden.catalog.model import Catalog
from stackwarden.functions.text import trim_and_lower, parse_unsigned_bigint
from stackwarden.logs.activity import acting_user
from stackwarden.logs.lines import LOG_ORDER, LINE_KEY
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.joins import skew_join

_BUNDLE_ACTIONS = ("add_bundle", "remove_bundle")


def bitstream_ids(df: DataFrame) -> DataFrame:
    """Return distinct `bitstream_id` values. Raise `ValueError` unless all are unsigned integers."""
    raw_id = col("bitstream_id").cast("string")
    if (
        invalid_rows := df.where(parse_unsigned_bigint(raw_id).isNull())
        .select(raw_id)
        .take(5)
    ):
        raise ValueError(
            f"Bitstream ids must be whole numbers, got {[row[0] for row in invalid_rows]}"
        )
    return df.select(parse_unsigned_bigint(raw_id).alias("bitstream_id")).distinct()


def file_clues(events: DataFrame) -> DataFrame:
    """Return each logged bitstream's latest `removal` and `link`, and `updated` and `logo` flags."""
    action = col("action")
    return (
        events.where(col("bitstream_id").isNotNull())
        .groupBy("bitstream_id")
        .agg(
            F.max(
                when(action == "remove_bitstream", _with_log_order("bundle_id"))
            ).alias("removal"),
            F.max(when(action == "link", _with_log_order("bundle_id"))).alias("link"),
            F.max(action == "update_bitstream").alias("updated"),
            F.max(action == "set_logo").alias("logo"),
        )
    )


def bundle_clues(events: DataFrame) -> DataFrame:
    """Return each logged bundle's latest addition to or removal from an item as `placement`."""
    bundle_events = events.where(col("action").isin(*_BUNDLE_ACTIONS))
    return bundle_events.groupBy("bundle_id").agg(
        F.max(_with_log_order("item_id")).alias("placement")
    )


def resolve_bundles(file_lineage: DataFrame) -> DataFrame:
    """Add `status` and `bundle_id` to `file_clues` rows, which are null for unlogged bitstreams.

    The bundle comes from the latest removal, falling back to the latest link if the bitstream was
    updated. A bitstream that was neither removed nor updated gets status 'logo' or 'not_found'.
    """
    is_removed = col("removal").isNotNull()
    is_updated = col("updated")
    status = (
        when(is_removed, "removed")
        .when(is_updated & col("link").isNotNull(), "updated")
        .when(is_updated, "updated_no_bundle")
        .when(col("logo"), "logo")
        .otherwise("not_found")
    )
    bundle_id = coalesce("removal.bundle_id", when(is_updated, col("link.bundle_id")))
    return file_lineage.withColumns({"status": status, "bundle_id": bundle_id})


def resolve_items(
    df: DataFrame, bundle_lineage: DataFrame, item2bundle: DataFrame
) -> DataFrame:
    """Add the parent `item_id` of each row's `bundle_id`, and record its origin in `item_source`.

    `bundle_lineage` takes precedence. The catalog is used only if the bundle has exactly one link.
    """
    log_links = bundle_lineage.select(
        "bundle_id", col("placement.item_id").alias("logged")
    )
    catalog_links = item2bundle.select("bundle_id", col("item_id").alias("linked"))
    log_item_id = F.max("logged")
    catalog_item_id = when(count("*") == 1, F.max("linked"))
    source = when(log_item_id.isNotNull(), "log").when(
        catalog_item_id.isNotNull(), "catalog"
    )
    items = (
        union_by_name([log_links, catalog_links])
        .groupBy("bundle_id")
        .agg(
            coalesce(log_item_id, catalog_item_id).alias("item_id"),
            source.alias("item_source"),
        )
    )
    return skew_join(df, items, "bundle_id", "left")


def trace_to_items(
    files: DataFrame, bundle_lineage: DataFrame, item2bundle: DataFrame
) -> DataFrame:
    """Resolve items for `resolve_bundles` rows; a bundle without an item gets status 'no_item'."""
    is_orphaned = col("bundle_id").isNotNull() & col("item_id").isNull()
    status = when(is_orphaned, "no_item").otherwise(col("status")).alias("status")
    traced = resolve_items(files, bundle_lineage, item2bundle)
    return traced.select("bitstream_id", status, "bundle_id", "item_id", "item_source")


def lookup_file_lineage(ids: DataFrame, events: DataFrame) -> DataFrame:
    """Left join the distinct `ids` to `file_clues`, keeping ids that have no log events."""
    return ids.select("bitstream_id").join(file_clues(events), "bitstream_id", "left")


def trace_bitstreams(
    ids: DataFrame, events: DataFrame, catalog: Catalog, url_prefix: str = URL_PREFIX
) -> DataFrame:
    """Return the status, bundle, item and handle URL for each distinct `bitstream_id`."""
    files = resolve_bundles(lookup_file_lineage(ids, events))
    traced = trace_to_items(files, bundle_clues(events), catalog["item2bundle"])
    return attach_handles(traced, catalog, url_prefix=url_prefix)


def trace_evidence(ids: DataFrame, events: DataFrame) -> DataFrame:
    """Return the log lines supporting each distinct id's trace, with their type in `evidence`."""
    resolved = resolve_bundles(lookup_file_lineage(ids, events))
    action, status = col("action"), col("status")
    is_updated = status.isin("updated", "updated_no_bundle")
    evidence_type = (
        when(action == "remove_bitstream", "removal")
        .when(is_updated & (action == "update_bitstream"), "update")
        .when(is_updated & (_with_log_order("bundle_id") == col("link")), "link")
        .when((status == "logo") & (action == "set_logo"), "logo")
        .when((status == "logo") & (action == "delete_bitstream"), "deletion")
    )
    file_evidence = skew_join(
        events, resolved.drop("bundle_id"), "bitstream_id"
    ).withColumn("evidence", evidence_type)

    latest_bundle_events = (
        events.where(action.isin(*_BUNDLE_ACTIONS))
        .groupBy("bundle_id")
        .agg(F.max(_with_log_order("line")).alias("last"))
        .select("bundle_id", "last.*", lit("bundle").alias("evidence"))
    )
    columns = ["bitstream_id", "evidence", *LINE_KEY, "line"]
    bundle_evidence = skew_join(resolved, latest_bundle_events, "bundle_id").select(
        *columns
    )
    return union_by_name(
        [
            file_evidence.select(*columns).dropna(subset="evidence").distinct(),
            bundle_evidence,
        ]
    )


def removal_audit(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Count bitstream removals by day, account and the item's owning collection."""
    removals = (
        events.where(col("action") == "remove_bitstream")
        .select(
            *LINE_KEY,
            "bitstream_id",
            "bundle_id",
            to_date("ts").alias("removal_day"),
            trim_and_lower(acting_user()).alias("account"),
        )
        .distinct()
    )
    removals_with_items = resolve_items(
        removals, bundle_clues(events), catalog["item2bundle"]
    )
    return (
        skew_join(removals_with_items, catalog["item"], "item_id", "left")
        .groupBy(
            "removal_day", "account", col("owning_collection").alias("collection_id")
        )
        .agg(
            count("*").alias("removals"),
            count_distinct("bitstream_id").alias("bitstreams"),
        )
    )


def link_log_reconciliation(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Return bundle-bitstream pairs whose latest logged change is not reflected in the catalog."""
    join_keys = ["bundle_id", "bitstream_id"]
    latest_changes = (
        events.where(col("action").isin("link", "remove_bitstream"))
        .groupBy(*join_keys)
        .agg(F.max(_with_log_order("action")).alias("last"))
        .select(*join_keys, "last.*")
    )
    catalog_links = catalog["bundle2bitstream"].groupBy(*join_keys).count()
    in_log = col("action") == "link"
    in_catalog = col("count").isNotNull()
    finding = when(in_catalog, "stale_link").otherwise("missing_link")
    mismatches = latest_changes.join(catalog_links, join_keys, "left").where(
        in_log != in_catalog
    )
    return mismatches.select(*join_keys, finding.alias("finding"), *LINE_KEY)


def _with_log_order(column: str) -> Column:
    """Wrap `column` in a struct that sorts in log order, so `max` returns the latest value."""
    return struct(*LOG_ORDER, column)
