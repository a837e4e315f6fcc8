"""Jobs that list and export metadata."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stackwarden.catalog import exports, metadata, register
from stackwarden.catalog.layout import Layout
from stackwarden.codes import ResourceType
from stackwarden.functions.csv import csv_record
from stackwarden.operators.joins import skew_join
from stackwarden.plans import site
from stackwarden.plans.common import job, open_catalog, publish_csv
from stackwarden.sinks.text import write_csv
from stackwarden.workspace import output_folder

_LISTED_FIELDS = {
    "titles": metadata.TITLE,
    "authors": metadata.AUTHOR,
    "subjects": metadata.SUBJECT,
    "identifiers": metadata.IDENTIFIER,
}


@job()
def relation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    uri: bool = False,
    strict: bool = False,
    layout: Layout = Layout.CURRENT,
    out: str | None = None,
) -> DataFrame:
    """Write each item's relations as CSV, with its URL, title, collection and submitter.

    If `uri` is set, list the relation URIs instead.
    """
    report = exports.build_relation_report(
        open_catalog(spark, data_dir, layout), uri, strict
    )
    return publish_csv(report, out, exports.RELATION_CSV)


@job(required=["collection_name"])
def collection_relation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    collection_name: str = site.FUNDER_COLLECTION,
    uri: bool = False,
    strict: bool = False,
    layout: Layout = Layout.CURRENT,
    out: str | None = None,
) -> DataFrame:
    """Write the grants referenced by non-withdrawn items in a funder's collection as CSV.

    If `uri` is set, list the grant URIs instead.
    """
    catalog = open_catalog(spark, data_dir, layout)
    report = exports.build_collection_relation_report(
        catalog, collection_name, uri, strict
    )
    return publish_csv(report, out, exports.COLLECTION_RELATION_CSV)


@job(required=["collection_handle"])
def collection_export(
    spark: SparkSession,
    data_dir: str,
    *,
    collection_handle: str = site.EXPORTED_COLLECTION,
    strict: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Write a collection's URLs, identifiers and titles as CSV for the source database."""
    report = exports.collection_export(
        open_catalog(spark, data_dir), collection_handle, strict
    )
    return publish_csv(report, out, exports.COLLECTION_EXPORT_CSV)


@job(required=["out"])
def handle_backload_merge(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Upsert the URLs of all non-withdrawn items into the register stored in `out`."""
    item_urls = register.export_item_urls(open_catalog(spark, data_dir))
    return register.upsert_register(item_urls, output_folder(spark, out))


@job(required=["field"])
def metadata_field_report(
    spark: SparkSession,
    data_dir: str,
    *,
    field: str = metadata.ADVISOR,
    layout: Layout = Layout.CURRENT,
    out: str | None = None,
) -> DataFrame:
    """Write all values of a field, given in dot notation, as CSV with their resource handles."""
    report = exports.build_metadata_field_report(
        open_catalog(spark, data_dir, layout), field
    )
    return publish_csv(report, out, exports.METADATA_FIELD_CSV)


@job()
def format_report(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the public file formats as CSV, with extensions, MIME type and support level."""
    report = exports.format_report(open_catalog(spark, data_dir))
    return publish_csv(report, out, exports.FORMAT_CSV)


@job()
def write_report_csv(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write all metadata values as CSV, distinguishing null from empty, and return the records."""
    dump = exports.build_metadata_dump(open_catalog(spark, data_dir))
    write_csv(dump, output_folder(spark, out), exports.METADATA_DUMP_CSV)
    record = csv_record(dump.schema, exports.METADATA_DUMP_CSV.force_quote)
    return dump.select("metadata_value_id", record.alias("csv_record"))


@job(required=["field"])
def field_values(
    spark: SparkSession,
    data_dir: str,
    *,
    field: str = "*.title",
    resource_type: ResourceType | None = None,
    layout: Layout = Layout.CURRENT,
) -> DataFrame:
    """Look up all values of a field given in dot notation, where '*' matches any schema."""
    catalog = open_catalog(spark, data_dir, layout)
    values = metadata.get_field_values(catalog, field, kind=resource_type)
    return skew_join(values, catalog.fields, "metadata_field_id").select(
        "metadata_value_id", "resource_type_id", "resource_id", "short_id", "text_value"
    )


@job()
def metadata_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Mapping[str, str] = _LISTED_FIELDS,
    resource_type: ResourceType = ResourceType.ITEM,
    separator: str = "||",
    layout: Layout = Layout.CURRENT,
) -> DataFrame:
    """Flatten multi-valued metadata into one wide row per resource; `fields` names the columns."""
    catalog = open_catalog(spark, data_dir, layout)
    resources = catalog.existing(resource_type)
    return metadata.attach_concatenated_values(
        resources, catalog, resource_type, fields, separator
    )


@job()
def resource_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    resource_type: ResourceType = ResourceType.ITEM,
    layout: Layout = Layout.CURRENT,
) -> DataFrame:
    """List all titles of the existing resources of the given type."""
    return metadata.get_resource_titles(
        open_catalog(spark, data_dir, layout), resource_type
    )
