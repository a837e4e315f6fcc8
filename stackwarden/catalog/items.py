"""Item-level queries: publication status, content files, embargoes and collection membership."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring

from stackwarden.catalog.handles import (
    URL_PREFIX,
    address,
    lookup_collection_id,
    get_handles,
)
from stackwarden.catalog.metadata import (
    ACCESSIONED,
    TITLE,
    find_by_title,
    get_resource_values,
)
from stackwarden.catalog.model import Catalog
from stackwarden.codes import ResourceType
from stackwarden.functions.times import date_literal
from stackwarden.operators.joins import salted_join, skew_join, require_unique_match
from stackwarden.operators.unions import union_totals

# The bundle that holds an item's deposited files, as opposed to licences and thumbnails.
CONTENT_BUNDLE = "ORIGINAL"


def published_items(
    catalog: Catalog, collection_handle: str | None = None, url_prefix: str = URL_PREFIX
) -> DataFrame:
    """Return archived, non-withdrawn items that have a handle and an existing owning collection.

    Returns `item_id, owning_collection, handle, url`. Items with a null flag are excluded.
    `collection_handle` filters to items owned by that collection, not those mapped into it.
    """
    items = catalog["item"].where(col("in_archive") & ~col("withdrawn"))
    if collection_handle is not None:
        collection_id = lookup_collection_id(catalog, collection_handle)
        items = items.where(col("owning_collection") == collection_id)
    collections = catalog.existing(ResourceType.COLLECTION).toDF("owning_collection")
    handles_by_item = get_handles(catalog, ResourceType.ITEM).groupBy("item_id")
    return (
        salted_join(items, collections, "owning_collection", "item_id", "left_semi")
        .select("item_id", "owning_collection")
        .join(handles_by_item.agg(F.min("handle").alias("handle")), "item_id")
        .withColumn("url", address("handle", url_prefix))
    )


def get_items_with_content(catalog: Catalog) -> DataFrame:
    """Return `item_id, content_files` for items with a non-deleted file in a content bundle."""
    file_counts = _aggregate_files_by_item(catalog, content_files(catalog, as_of=None))
    return file_counts.select("item_id", col("files").alias("content_files"))


def get_file_embargoes(catalog: Catalog, as_of: date = date.min) -> DataFrame:
    """Return `bitstream_id, embargo_until`. Any policy that starts after `as_of` is an embargo."""
    is_file_policy = col("resource_type_id") == ResourceType.BITSTREAM
    return (
        catalog["resourcepolicy"]
        .where(is_file_policy & (col("start_date") > date_literal(as_of)))
        .groupBy(col("resource_id").alias("bitstream_id"))
        .agg(F.max("start_date").alias("embargo_until"))
    )


def embargoed_items(catalog: Catalog, as_of: date) -> DataFrame:
    """Return `item_id, embargoed_files, embargo_until` for items with an embargoed content file."""
    files = content_files(catalog, as_of).where(col("embargo_until").isNotNull())
    return _aggregate_files_by_item(catalog, files).withColumnRenamed(
        "files", "embargoed_files"
    )


def get_accession_years(catalog: Catalog, year: str | None = None) -> DataFrame:
    """Return `item_id, accession_year`, the minimum four-character prefix of the accession dates.

    `year` filters to items first accessioned in that year, not those re-accessioned in it.
    """
    years = (
        get_resource_values(catalog, ResourceType.ITEM, ACCESSIONED, "accessioned")
        .dropna()
        .groupBy("item_id")
        .agg(F.min(substring("accessioned", 1, 4)).alias("accession_year"))
    )
    return years if year is None else years.where(col("accession_year") == year)


def attach_access(items: DataFrame, catalog: Catalog, as_of: date | None) -> DataFrame:
    """Add `has_content` and `embargo_until` to distinct items. Skip embargoes if `as_of` is None.

    Files are pre-aggregated by bundle and then by item to avoid join fan-out.
    """
    latest_embargo = F.max("embargo_until").alias("embargo_until")
    bundles = content_files(catalog, as_of).groupBy("bundle_id").agg(latest_embargo)
    access = (
        skew_join(catalog["item2bundle"], bundles, "bundle_id")
        .groupBy("item_id")
        .agg(latest_embargo)
    )
    joined = items.join(access.withColumn("has_content", lit(True)), "item_id", "left")
    return joined.fillna({"has_content": False})


def get_collection_item_links(
    catalog: Catalog,
    handle: str | None = None,
    name: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the `collection2item` links, optionally filtered by collection handle or name.

    If several collections share the name, the lowest id is used, or the job fails if `strict`.
    """
    links = catalog["collection2item"].dropna(subset=["collection_id", "item_id"])
    if handle is not None:
        links = links.where(
            col("collection_id") == lookup_collection_id(catalog, handle)
        )
    if name is not None:
        title_match = find_by_title(catalog, ResourceType.COLLECTION, name).agg(
            F.min("collection_id").alias("collection"),
            count("*").alias("candidates"),
            lit(name).alias("title"),
        )
        matched_id = (
            require_unique_match("collection", col("candidates"), "title")
            if strict
            else "collection"
        )
        links = links.where(
            col("collection_id") == title_match.select(matched_id).scalar()
        )
    return links


def get_collection_items(
    catalog: Catalog, links: DataFrame, keep_withdrawn: bool = False
) -> DataFrame:
    """Return `link_id, collection_id, item_id, is_mapped` for `get_collection_item_links` rows.

    An item is mapped if a different collection owns it.
    """
    linked_items = skew_join(links, catalog["item"], "item_id", "left")
    if not keep_withdrawn:
        linked_items = linked_items.where(~col("withdrawn").eqNullSafe(True))
    is_mapped = col("owning_collection") != col("collection_id")
    return linked_items.select(
        col("id").alias("link_id"),
        "collection_id",
        "item_id",
        is_mapped.alias("is_mapped"),
    )


def content_files(catalog: Catalog, as_of: date | None) -> DataFrame:
    """Return `bundle_id, bitstream_id, embargo_until` per link to a non-deleted content file."""
    active_files = catalog["bitstream"].where(~col("deleted")).select("bitstream_id")
    if as_of is None:
        active_files = active_files.withColumn("embargo_until", lit(None).cast("date"))
    else:
        active_files = active_files.join(
            get_file_embargoes(catalog, as_of), "bitstream_id", "left"
        )
    return skew_join(
        get_content_links(catalog, "bundle2bitstream").drop("id"),
        active_files,
        "bitstream_id",
    )


def get_content_links(catalog: Catalog, link_table: str) -> DataFrame:
    """Return the rows of a link table that reference a content bundle."""
    titles = get_resource_values(catalog, ResourceType.BUNDLE, TITLE, "title")
    bundles = (
        titles.where(col("title") == CONTENT_BUNDLE).select("bundle_id").distinct()
    )
    return salted_join(catalog[link_table], bundles, "bundle_id", "id", "left_semi")


def _aggregate_files_by_item(catalog: Catalog, files: DataFrame) -> DataFrame:
    """Return `item_id, files, embargo_until`: each item's distinct file count and last embargo."""
    return union_totals(
        catalog["item2bundle"]
        .select("item_id", "bundle_id")
        .toDF("owner", "set_id")
        .dropna(),
        files.withColumnsRenamed({"bundle_id": "set_id", "bitstream_id": "element"}),
        files=(F.sum, lit(1)),
        embargo_until=(F.max, "embargo_until"),
    ).withColumnRenamed("owner", "item_id")
