"""The catalog data model: its 20 tables and the dotted names of its metadata fields."""

from collections.abc import Callable
from functools import cache, cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit

from stackwarden.codes import RESOURCE_TABLES, ResourceType
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.joins import semi_join
from stackwarden.schemas import SCHEMAS


class Link(NamedTuple):
    """A link table between parent and child resources."""

    parent: ResourceType
    child: ResourceType
    id_column: str = "id"

    @property
    def columns(self) -> tuple[str, str, str]:
        """The names of the primary key, parent id and child id columns."""
        return self.id_column, self.parent.id_column, self.child.id_column


LINKS = {
    "community2collection": Link(ResourceType.COMMUNITY, ResourceType.COLLECTION),
    "collection2item": Link(ResourceType.COLLECTION, ResourceType.ITEM),
    "item2bundle": Link(ResourceType.ITEM, ResourceType.BUNDLE),
    "bundle2bitstream": Link(ResourceType.BUNDLE, ResourceType.BITSTREAM),
    "epersongroup2eperson": Link(ResourceType.GROUP, ResourceType.EPERSON),
    "subscription": Link(
        ResourceType.COLLECTION, ResourceType.EPERSON, "subscription_id"
    ),
}

# Resources whose table holds only an id and, in the legacy layout, a name.
NAMED_TYPES = (
    ResourceType.BUNDLE,
    ResourceType.COLLECTION,
    ResourceType.COMMUNITY,
    ResourceType.GROUP,
)

# Tables that are exported unchanged.
PLAIN_TABLES = (
    "item",
    "bitstream",
    "eperson",
    "handle",
    "metadatavalue",
    "resourcepolicy",
)

CATALOG_SCHEMAS = {
    **{name: SCHEMAS[name] for name in PLAIN_TABLES},
    **{
        RESOURCE_TABLES[kind]: f"{kind.id_column} bigint, name string"
        for kind in NAMED_TYPES
    },
    **{
        name: ", ".join(f"{c} bigint" for c in link.columns)
        for name, link in LINKS.items()
    },
    "metadataschemaregistry": "metadata_schema_id bigint, short_id string",
    "metadatafieldregistry": (
        "metadata_field_id bigint, metadata_schema_id bigint, element string, qualifier string"
    ),
    "bitstreamformatregistry": (
        "bitstream_format_id bigint, short_description string, mimetype string, "
        "support_level int, internal boolean"
    ),
    "fileextension": "bitstream_format_id bigint, extension string",
}

ANY_SCHEMA = "*"


class FieldName(NamedTuple):
    """A parsed metadata field name. A missing qualifier matches only the unqualified field."""

    schema: str
    element: str
    qualifier: str | None = None

    @classmethod
    def parse(cls, field_name: str) -> "FieldName":
        """Split 'schema.element' or 'schema.element.qualifier'; the schema may be '*'."""
        parts = field_name.split(".")
        if len(parts) not in (2, 3) or not all(parts):
            raise ValueError(
                f"Expected a field as schema.element[.qualifier], got {field_name!r}"
            )
        return cls(*parts)


class Catalog:
    """The catalog's tables by name, loaded lazily on first access."""

    max_inline_fields = 10_000

    def __init__(self, load: Callable[[str], DataFrame]) -> None:
        self._load = cache(load)

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    def replacing(self, **tables: DataFrame) -> "Catalog":
        """Return a new catalog with the given tables overridden."""
        new_catalog = Catalog(
            lambda name: tables[name] if name in tables else self[name]
        )
        # A source may load `fields` more cheaply, so reuse it if the registries are unchanged.
        registries = tables.keys() & {"metadataschemaregistry", "metadatafieldregistry"}
        if all(tables[name] is self[name] for name in registries):
            new_catalog.fields = self.fields
        return new_catalog

    def about(self, items: DataFrame) -> "Catalog":
        """Return a catalog with `item`, `handle` and `metadatavalue` filtered to these `item_id`s.

        Materialize `items` first. If it is small, Spark can then filter those tables at scan time.
        """
        ids = items.select(col("item_id").alias("resource_id"))
        is_item = col("resource_type_id") == ResourceType.ITEM
        return self.replacing(
            item=semi_join(self["item"], items, "item_id"),
            handle=semi_join(self["handle"].where(is_item), ids, "resource_id"),
            metadatavalue=semi_join(
                self["metadatavalue"].where(is_item), ids, "resource_id"
            ),
        )

    def existing(self, kind: ResourceType) -> DataFrame:
        """Return the ids present in the given resource type's own table."""
        if kind not in RESOURCE_TABLES:
            raise ValueError(f"No table lists resources of type {kind.name}")
        return self[RESOURCE_TABLES[kind]].select(kind.id_column)

    @cached_property
    def fields(self) -> DataFrame:
        """The registered fields: `metadata_field_id, short_id, element, qualifier`."""
        return (
            self["metadatafieldregistry"]
            .join(self["metadataschemaregistry"], "metadata_schema_id", "left")
            .select("metadata_field_id", "short_id", "element", "qualifier")
        )

    @cached_property
    def named_resources(self) -> DataFrame:
        """The resources with a legacy name column: `resource_id, resource_type_id, name`."""
        return union_by_name(
            self[RESOURCE_TABLES[kind]]
            .select(kind.id_column, lit(kind), "name")
            .toDF("resource_id", "resource_type_id", "name")
            for kind in NAMED_TYPES
        )

    def is_field(self, field_name: str) -> Column:
        """Return a predicate that matches rows whose `metadata_field_id` is the named field.

        The ids are inlined as literals to allow predicate pushdown to the Parquet scan. A registry
        with more than `max_inline_fields` entries is joined instead.
        """
        schema, element, qualifier = FieldName.parse(field_name)
        if len(self._registry) <= self.max_inline_fields:
            ids = [
                entry.metadata_field_id
                for entry in self._registry
                if schema in (ANY_SCHEMA, entry.short_id)
                and (entry.element, entry.qualifier) == (element, qualifier)
            ]
        else:
            ids = self.fields.where(
                (lit(schema == ANY_SCHEMA) | (col("short_id") == schema))
                & (col("element") == element)
                & col("qualifier").eqNullSafe(qualifier)
            ).select("metadata_field_id")
        return col("metadata_field_id").isin(ids)

    @cached_property
    def _registry(self) -> list[Row]:
        return self.fields.take(self.max_inline_fields + 1)
