"""Metadata quality checks: missing values, duplicates and misspellings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from stackwarden.catalog import metadata
from stackwarden.catalog.items import published_items
from stackwarden.catalog.metadata import get_field_values, get_resource_titles
from stackwarden.catalog.model import LINKS, Catalog
from stackwarden.codes import ResourceType
from stackwarden.functions.sketches import distinct_sketch
from stackwarden.functions.text import trim_and_lower, is_not_blank
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.spelling import one_edit_pairs
from stackwarden.operators.unions import union_sizes
from stackwarden.workspace import materialize

REPORTED_FIELDS = (
    metadata.TITLE,
    metadata.ACCESSIONED,
    metadata.IDENTIFIER,
    metadata.RELATION,
    metadata.RELATION_URI,
)

# Fields expected to have one value per resource, and links expected to have one parent per child.
_SINGLE_VALUED_FIELDS = {
    "title": metadata.TITLE,
    "firstname": metadata.FIRST_NAME,
    "lastname": metadata.LAST_NAME,
}
_SINGLE_PARENT_LINKS = ("community2collection", "item2bundle", "bundle2bitstream")

_LOOKUP_KEY = ["lookup", "resource_type_id", "resource_id"]


def find_ambiguous_lookups(catalog: Catalog) -> DataFrame:
    """Find resources with multiple titles, names, handles or parents, and same-title collections.

    These are the rows on which a strict report would fail.
    """
    lookup_name = coalesce(
        *(when(catalog.is_field(f), name) for name, f in _SINGLE_VALUED_FIELDS.items())
    )
    candidates = [
        get_field_values(catalog, *_SINGLE_VALUED_FIELDS.values()).select(
            lookup_name, *_LOOKUP_KEY[1:]
        ),
        catalog["handle"].select(lit("handle"), *_LOOKUP_KEY[1:]),
    ]
    for table in _SINGLE_PARENT_LINKS:
        child = LINKS[table].child
        candidates.append(
            catalog[table].select(lit("parent"), lit(child), child.id_column)
        )
    counts = (
        union_by_name(df.toDF(*_LOOKUP_KEY) for df in candidates)
        .dropna()
        .groupBy(*_LOOKUP_KEY)
        .count()
    )

    titles = materialize(
        get_resource_titles(catalog, ResourceType.COLLECTION).dropna().distinct()
    )
    title_match_counts = union_sizes(
        titles.toDF("owner", "set_id"), titles.toDF("element", "set_id")
    )
    shared_titles = title_match_counts.select(
        lit("shared_title"), lit(ResourceType.COLLECTION), "owner", "elements"
    )
    all_counts = union_by_name(
        df.toDF(*_LOOKUP_KEY, "row_count") for df in (counts, shared_titles)
    )
    return all_counts.where(col("row_count") > 1)


def compute_metadata_completeness(
    catalog: Catalog, fields: Sequence[str] = REPORTED_FIELDS
) -> DataFrame:
    """Count published items where each field is populated or repeated, per owning collection."""
    field_columns = {field: f"field_{index}" for index, field in enumerate(fields)}
    counts_by_item = (
        get_field_values(catalog, *fields, kind=ResourceType.ITEM)
        .where(is_not_blank("text_value"))
        .withColumns(
            {column: catalog.is_field(field) for field, column in field_columns.items()}
        )
        .groupBy(col("resource_id").alias("item_id"))
        .agg(*(count_if(column).alias(column) for column in field_columns.values()))
    )
    measures = (
        struct(
            lit(field).alias("field_name"),
            count("*").alias("total_items"),
            count_if(col(column) >= 1).alias("filled_items"),
            count_if(col(column) >= 2).alias("repeated_items"),
        )
        for field, column in field_columns.items()
    )
    return (
        published_items(catalog)
        .join(counts_by_item, "item_id", "left")
        .groupBy(col("owning_collection").alias("collection_id"))
        .agg(array(*measures).alias("measures"))
        .select("collection_id", inline("measures"))
        .withColumn("filled_share", col("filled_items") / col("total_items"))
    )


def find_contributor_name_variants(catalog: Catalog) -> DataFrame:
    """Find pairs of author or advisor names at edit distance 1, ignoring case and extra spaces."""
    name_counts = (
        get_field_values(
            catalog, metadata.AUTHOR, metadata.ADVISOR, kind=ResourceType.ITEM
        )
        .where(is_not_blank("text_value"))
        .groupBy(
            regexp_replace(trim_and_lower("text_value"), " {2,}", " ").alias("name")
        )
        .agg(count("*").alias("uses"))
    )
    return one_edit_pairs(materialize(name_counts), "name").select(
        "name_a", "name_b", "uses_a", "uses_b"
    )


def estimate_field_cardinality(catalog: Catalog) -> DataFrame:
    """Count rows and nulls, and estimate distinct values and resources, per registered field.

    The estimates use HyperLogLog sketches that are merged map-side, so no raw values are shuffled.
    """
    field_stats = (
        catalog["metadatavalue"]
        .groupBy("metadata_field_id")
        .agg(
            count("*").alias("value_rows"),
            count_if(col("text_value").isNull()).alias("null_values"),
            hll_sketch_estimate(distinct_sketch("text_value")).alias("distinct_values"),
            hll_sketch_estimate(distinct_sketch(*_LOOKUP_KEY[1:])).alias(
                "distinct_resources"
            ),
        )
    )
    registered_fields = catalog.fields.select("metadata_field_id")
    return registered_fields.join(field_stats, "metadata_field_id", "left").fillna(0)
