"""Metadata exports for funders, source databases and cataloguers.

If a title, handle or name lookup has multiple matches, the export uses the minimum value,
or fails if `strict` is set.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit

from stackwarden.catalog.handles import address, attach_handles, get_handles
from stackwarden.catalog.items import get_collection_items, get_collection_item_links
from stackwarden.catalog.metadata import (
    IDENTIFIER,
    RELATION,
    RELATION_URI,
    TITLE,
    attach_concatenated_values,
    get_field_values,
    get_resource_titles,
    get_resource_values,
)
from stackwarden.catalog.model import Catalog
from stackwarden.codes import SUPPORT_LEVEL_NAMES, ResourceType
from stackwarden.functions.logic import decode
from stackwarden.functions.text import join_sorted
from stackwarden.operators.joins import lookup, salted_join, skew_join
from stackwarden.sinks.text import CsvFormat
from stackwarden.workspace import materialize

_ITEM_DETAIL_COLUMNS = ("item_title", "owning_collection_name", "submitter_email")

RELATION_CSV = CsvFormat(order_by=("item_id",), force_quote=_ITEM_DETAIL_COLUMNS)
COLLECTION_RELATION_CSV = CsvFormat(
    order_by=("dc_value", "item_id"), force_quote=_ITEM_DETAIL_COLUMNS
)
COLLECTION_EXPORT_CSV = CsvFormat(
    order_by=("identifiers", "item_id"),
    is_unique=True,
    force_quote=("handle", "identifiers", "item_id", "titles"),
)
METADATA_FIELD_CSV = CsvFormat(order_by=("field_value",))
METADATA_DUMP_CSV = CsvFormat(
    order_by=("metadata_value_id",), is_unique=True, force_quote=("resource_id",)
)
FORMAT_CSV = CsvFormat(
    order_by=("name",),
    force_quote=("extensions",),
    headings={
        "name": "Name",
        "extensions": "Extensions",
        "mime_type": "MIME Type",
        "support_level": "Support Level",
    },
)


def build_relation_report(
    catalog: Catalog, use_uri: bool = False, strict: bool = False
) -> DataFrame:
    """Return the relations (or relation URIs) of all items, with item details."""
    return _attach_owner_details(
        _get_relations(catalog, use_uri, strict), catalog, strict
    )


def build_collection_relation_report(
    catalog: Catalog, collection_name: str, use_uri: bool = False, strict: bool = False
) -> DataFrame:
    """Build the relation report for a collection's non-withdrawn items, including mapped items."""
    links = get_collection_item_links(catalog, name=collection_name, strict=strict)
    item_ids = materialize(get_collection_items(catalog, links).select("item_id"))
    relations = _attach_owner_details(
        _get_relations(catalog.about(item_ids), use_uri, strict), catalog, strict
    )
    return skew_join(relations, item_ids, "item_id")


def collection_export(
    catalog: Catalog, collection_handle: str, strict: bool = False
) -> DataFrame:
    """Return the URL, identifiers and titles of a collection's items, including withdrawn items."""
    item_ids = materialize(
        get_collection_item_links(catalog, handle=collection_handle).select("item_id")
    )
    scoped_catalog = catalog.about(item_ids)
    fields = {"identifiers": IDENTIFIER, "titles": TITLE}
    item_details = attach_concatenated_values(
        item_ids.distinct(), scoped_catalog, ResourceType.ITEM, fields
    )
    item_details = attach_handles(item_details, scoped_catalog, strict=strict)
    # Details are computed once per item, even if the collection links to it multiple times.
    return skew_join(item_ids, item_details, "item_id").select(
        col("url").alias("handle"), "identifiers", "item_id", "titles"
    )


def build_metadata_field_report(catalog: Catalog, field: str) -> DataFrame:
    """Return one row per field value and resource handle, across all resource types."""
    join_keys = ["resource_id", "resource_type_id"]
    return skew_join(
        get_field_values(catalog, field), catalog["handle"], join_keys
    ).select(
        "handle", lit(field).alias("field_name"), col("text_value").alias("field_value")
    )


def build_metadata_dump(catalog: Catalog) -> DataFrame:
    """Return all metadata values, with an `is_item` flag for those that describe an item."""
    is_item = (col("resource_type_id") == ResourceType.ITEM).alias("is_item")
    values = catalog["metadatavalue"]
    return values.select("metadata_value_id", "resource_id", is_item, "text_value")


def format_report(catalog: Catalog) -> DataFrame:
    """Return the file formats visible to depositors, with extensions, MIME type and support level."""
    extensions = (
        catalog["fileextension"]
        .groupBy("bitstream_format_id")
        .agg(collect_list("extension").alias("extensions"))
    )
    public_formats = catalog["bitstreamformatregistry"].where(~col("internal"))
    return public_formats.join(extensions, "bitstream_format_id", "left").select(
        col("short_description").alias("name"),
        join_sorted("extensions", ", ").alias("extensions"),
        col("mimetype").alias("mime_type"),
        decode("support_level", SUPPORT_LEVEL_NAMES, "Unrecognised").alias(
            "support_level"
        ),
    )


def _get_relations(catalog: Catalog, use_uri: bool, strict: bool) -> DataFrame:
    field = RELATION_URI if use_uri else RELATION
    values = get_resource_values(catalog, ResourceType.ITEM, field, "dc_value")
    collection_id = col("owning_collection").alias("collection_id")
    return lookup(
        values.withColumn("dc_field", lit(field)),
        "item_id",
        get_handles(catalog, ResourceType.ITEM),
        get_resource_values(catalog, ResourceType.ITEM, TITLE, "item_title"),
        catalog["item"].select("item_id", "submitter_id", collection_id),
        strict=strict,
    )


def _attach_owner_details(
    relations: DataFrame, catalog: Catalog, strict: bool
) -> DataFrame:
    collection_titles = get_resource_titles(
        catalog, ResourceType.COLLECTION, "owning_collection_name"
    )
    relations = materialize(relations)
    enriched = lookup(
        relations,
        "collection_id",
        collection_titles,
        strict=strict,
        spread_by="item_id",
    )
    emails = catalog["eperson"].select("eperson_id", "email")
    emails = emails.toDF("submitter_id", "submitter_email")
    enriched = salted_join(enriched, emails, "submitter_id", "item_id", "left")
    return enriched.select(
        "item_id",
        address("handle").alias("handle"),
        "dc_field",
        "dc_value",
        *_ITEM_DETAIL_COLUMNS
    )
