"""Queries over metadata, which the catalog stores as one row per resource, field and value."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, when

from stackwarden.catalog.model import Catalog
from stackwarden.codes import ResourceType
from stackwarden.functions.logic import any_of
from stackwarden.functions.text import join_sorted
from stackwarden.operators.joins import skew_join

# The fields that reports rely on.
TITLE = "dc.title"
AUTHOR = "dc.contributor.author"
ADVISOR = "dc.contributor.advisor"
SUBJECT = "dc.subject"
WORK_TYPE = "dc.type"
ACCESSIONED = "dc.date.accessioned"
IDENTIFIER = "dc.identifier"
RELATION = "dc.relation"
RELATION_URI = "dc.relation.uri"
REPLACED_BY = "dc.relation.isreplacedby"
FIRST_NAME = "eperson.firstname"
LAST_NAME = "eperson.lastname"


def get_field_values(
    catalog: Catalog, *fields: str, kind: ResourceType | None = None
) -> DataFrame:
    """Return the `metadatavalue` rows for dotted field names, optionally for one resource type."""
    values = catalog["metadatavalue"].where(any_of(map(catalog.is_field, fields)))
    return values if kind is None else values.where(col("resource_type_id") == kind)


def get_resource_values(
    catalog: Catalog, kind: ResourceType, field: str, output_column: str
) -> DataFrame:
    """Return one row per field value: the resource's id column and the text as `output_column`."""
    values = get_field_values(catalog, field, kind=kind)
    return values.select("resource_id", "text_value").toDF(
        kind.id_column, output_column
    )


def get_resource_titles(
    catalog: Catalog, kind: ResourceType, output_column: str = "title"
) -> DataFrame:
    """Return one row per title for each existing resource of the given type."""
    titles = get_resource_values(catalog, kind, TITLE, output_column)
    return skew_join(titles, catalog.existing(kind), kind.id_column, "left_semi")


def find_by_title(catalog: Catalog, kind: ResourceType, title: str) -> DataFrame:
    """Return the ids of existing resources of the given type whose title matches exactly."""
    matches = get_resource_titles(catalog, kind).where(col("title") == title)
    return matches.select(kind.id_column).distinct()


def attach_concatenated_values(
    resources: DataFrame,
    catalog: Catalog,
    kind: ResourceType,
    fields: Mapping[str, str],
    separator: str = "||",
) -> DataFrame:
    """Add a column of concatenated values to distinct resources for each entry in `fields`.

    Values are sorted and joined by `separator`, keeping duplicates; a field with no values gives
    ''. All fields share one scan and one shuffle. Each list is collected into a single value, so it
    must fit in a task's memory.
    """
    values = get_field_values(catalog, *fields.values(), kind=kind).select(
        col("resource_id").alias(kind.id_column),
        *(
            when(catalog.is_field(f), col("text_value")).alias(n)
            for n, f in fields.items()
        ),
    )
    concatenated = (
        values.dropna(subset=kind.id_column)
        .groupBy(kind.id_column)
        .agg(
            *(join_sorted(collect_list(name), separator).alias(name) for name in fields)
        )
    )
    return resources.join(concatenated, kind.id_column, "left").fillna(
        "", subset=list(fields)
    )
