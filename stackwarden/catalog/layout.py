"""Conversion from the legacy table layout to the current one.

The legacy layout stores metadata for items only, and other resources' names in columns. The
current layout stores both as metadata. Converting up front lets every report support both layouts.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from stackwarden.catalog.metadata import FIRST_NAME, LAST_NAME, TITLE
from stackwarden.catalog.model import Catalog, FieldName
from stackwarden.codes import ResourceType
from stackwarden.operators.frames import literal_rows, union_by_name
from stackwarden.operators.joins import skew_join


class Layout(StrEnum):
    """The supported versions of the catalog's table layout."""

    LEGACY = "legacy"
    CURRENT = "current"


def upgrade_layout(catalog: Catalog) -> Catalog:
    """Convert a legacy catalog's name columns to metadata rows, registering any missing fields.

    New schemas, fields and values get ids above the highest retained id. Only item metadata is
    retained and the rest is regenerated, so the conversion is idempotent.
    """
    item_metadata = catalog["metadatavalue"].where(
        col("resource_type_id") == ResourceType.ITEM
    )
    parsed_fields = {
        field_name: FieldName.parse(field_name)
        for field_name in (TITLE, FIRST_NAME, LAST_NAME)
    }
    schemas, schema_ids = _register_missing_entries(
        catalog["metadataschemaregistry"],
        {field.schema: (field.schema,) for field in parsed_fields.values()},
        users=catalog["metadatafieldregistry"],
    )
    fields, field_ids = _register_missing_entries(
        catalog["metadatafieldregistry"],
        {
            field_name: (schema_ids[field.schema], field.element, None)
            for field_name, field in parsed_fields.items()
        },
        users=item_metadata,
    )

    accounts = catalog["eperson"].withColumns(
        {
            "resource_type_id": lit(ResourceType.EPERSON),
            "resource_id": col("eperson_id"),
        }
    )
    name_columns = [
        (catalog.named_resources, "name", TITLE),
        (accounts, "firstname", FIRST_NAME),
        (accounts, "lastname", LAST_NAME),
    ]
    name_metadata = union_by_name(
        resources.where(col(column).isNotNull()).select(
            "resource_type_id",
            "resource_id",
            lit(field_ids[field_name]).cast("bigint").alias("metadata_field_id"),
            col(column).alias("text_value"),
        )
        for resources, column, field_name in name_columns
    )
    next_id = item_metadata.agg(zeroifnull(F.max("metadata_value_id")) + 1).scalar()
    name_metadata = name_metadata.withColumn(
        "metadata_value_id", next_id + monotonically_increasing_id()
    )
    return catalog.replacing(
        metadataschemaregistry=schemas,
        metadatafieldregistry=fields,
        metadatavalue=union_by_name([item_metadata, name_metadata]),
    )


def get_values_with_field_names(catalog: Catalog) -> DataFrame:
    """Return all metadata values with their dotted field name, or null for unregistered fields."""
    field_name = concat_ws(".", "short_id", "element", "qualifier").alias("field_name")
    field_lookup = catalog.fields.select("metadata_field_id", field_name)
    return skew_join(
        catalog["metadatavalue"], field_lookup, "metadata_field_id", "left"
    ).select("resource_type_id", "resource_id", "field_name", "text_value")


def _register_missing_entries(
    registry: DataFrame, entries: dict[str, tuple], users: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Append missing entries to a registry, and return the registry and the id of every entry.

    Each entry holds the values of all columns after the id. `users` is the referencing table. New
    ids also exceed its dangling foreign keys, so orphaned rows cannot match a new entry.
    """
    id_column, *value_columns = registry.columns

    def min_matching_id(values: tuple) -> Column:
        is_match = struct(*value_columns) == struct(
            *(lit(v).alias(c) for c, v in zip(value_columns, values))
        )
        return F.min(when(is_match, col(id_column)))

    ids = dict(
        zip(entries, registry.agg(*map(min_matching_id, entries.values())).first())
    )
    missing = [name for name in entries if ids[name] is None]
    if not missing:
        return registry, ids
    max_id = (
        union_by_name([registry, users]).agg(zeroifnull(F.max(id_column))).first()[0]
    )
    ids |= {name: max_id + offset for offset, name in enumerate(missing, start=1)}
    rows = [(ids[name], *entries[name]) for name in missing]
    new_entries = literal_rows(
        registry.sparkSession, registry.schema.toNullable().simpleString(), rows
    )
    return union_by_name([registry, new_entries]), ids
