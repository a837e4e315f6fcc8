"""Counts of published items: the annual report and its breakdowns by collection, year and grant.

Each item is counted once, under its owning collection. An item is embargoed if any of its content
files is embargoed.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, trunc, when

from stackwarden.catalog.handles import get_handles
from stackwarden.catalog.items import (
    get_accession_years,
    attach_access,
    published_items,
)
from stackwarden.catalog.metadata import RELATION, TITLE, get_resource_values
from stackwarden.catalog.model import Catalog
from stackwarden.codes import ResourceType
from stackwarden.functions.text import trim_and_lower, is_not_blank, matches
from stackwarden.operators.joins import lookup, skew_join
from stackwarden.sinks.text import CsvFormat

REPOSITORY_STATS_CSV = CsvFormat(force_quote=("for_year", "now", "db_range"))

# Runs on 1 January and 1 February still report on the previous year.
REPORTING_LAG = timedelta(days=40)


def get_reporting_year(as_of: date) -> str:
    """Return the default reporting year for a report run on `as_of`."""
    return str((as_of - REPORTING_LAG).year)


def repository_stats(
    catalog: Catalog,
    as_of: datetime,
    year: str | None = None,
    collection_handle: str | None = None,
) -> DataFrame:
    """Return the annual report as one row, for the whole repository or a single collection."""
    year = year or get_reporting_year(as_of)
    scope = f"Collection-Handle-{collection_handle}-Only"
    counts = _get_holdings(catalog, as_of, collection_handle).agg(
        *_access_count_columns(), *_year_count_columns(year)
    )
    return counts.select(
        col("open_items").alias("icount_1_bitstream_notembargo"),
        col("embargoed_items").alias("icount_2_bitstream_embargo"),
        (col("open_items") + col("embargoed_items")).alias("icount_3_bitstream_total"),
        col("metadata_only_items").alias("icount_4_notbitstream_total"),
        col("total_items").alias("icount_7_total"),
        lit(year).alias("for_year"),
        col("year_metadata_only").alias("icount_5_notbitstream_year"),
        col("year_with_content").alias("icount_6_bitstream_year"),
        lit(f"{as_of:%Y-%m-%d %H:%M:%S}").alias("now"),
        lit("All-Collections" if collection_handle is None else scope).alias(
            "db_range"
        ),
    )


def stats_by_collection(
    catalog: Catalog, as_of: date, year: str | None = None
) -> DataFrame:
    """Return the annual report counts for every existing collection, including empty ones."""
    counts = (
        _get_holdings(catalog, as_of)
        .groupBy(col("owning_collection").alias("collection_id"))
        .agg(
            *_access_count_columns(),
            *_year_count_columns(year or get_reporting_year(as_of)),
        )
    )
    collections = lookup(
        catalog.existing(ResourceType.COLLECTION),
        "collection_id",
        get_handles(catalog, ResourceType.COLLECTION, "coll_hdl"),
        get_resource_values(catalog, ResourceType.COLLECTION, TITLE, "coll_name"),
    )
    return collections.join(counts, "collection_id", "left").fillna(0)


def growth_by_year(catalog: Catalog) -> DataFrame:
    """Count items by accession year, with a running total. Undated items are grouped under null."""
    year = col("accession_year")
    yearly_counts = (
        _get_holdings(catalog, as_of=None)
        .groupBy(when(matches(year, "^[0-9]{4}"), year).alias("accession_year"))
        .agg(
            count_if("has_content").alias("with_content"),
            count_if(~col("has_content")).alias("metadata_only"),
        )
    )
    # Years have four digits, so a window partition holds at most 10,000 rows.
    cumulative_window = Window.partitionBy(year.isNull()).orderBy(year)
    running_total = F.sum(col("with_content") + col("metadata_only")).over(
        cumulative_window
    )
    return yearly_counts.withColumn(
        "running_total", when(year.isNotNull(), running_total)
    )


def build_embargo_release_calendar(catalog: Catalog, as_of: date) -> DataFrame:
    """Count items whose last embargo ends, and items still embargoed, per collection and month."""
    monthly_releases = (
        attach_access(published_items(catalog), catalog, as_of)
        .where(col("embargo_until").isNotNull())
        .groupBy(
            col("owning_collection").alias("collection_id"),
            trunc("embargo_until", "month").alias("release_month"),
        )
        .agg(count("*").alias("released_items"))
    )
    descending_window = Window.partitionBy("collection_id").orderBy(
        desc("release_month")
    )
    still_embargoed = F.sum("released_items").over(descending_window) - col(
        "released_items"
    )
    return monthly_releases.withColumn("still_embargoed", still_embargoed)


def summarize_open_access_by_grant(catalog: Catalog, as_of: date) -> DataFrame:
    """Count the open, embargoed and metadata-only published items that reference each grant."""
    grants = (
        get_resource_values(catalog, ResourceType.ITEM, RELATION, "grant_ref")
        .where(is_not_blank("grant_ref"))
        .withColumn("grant_ref", trim_and_lower("grant_ref"))
        .distinct()
    )
    grant_items = skew_join(
        grants, attach_access(published_items(catalog), catalog, as_of), "item_id"
    )
    counts = grant_items.groupBy("grant_ref").agg(*_access_count_columns())
    return counts.select(
        "grant_ref",
        "total_items",
        "open_items",
        "embargoed_items",
        "metadata_only_items",
        (col("open_items") / col("total_items")).alias("open_share"),
    )


def _get_holdings(
    catalog: Catalog, as_of: date | None, collection_handle: str | None = None
) -> DataFrame:
    items = attach_access(published_items(catalog, collection_handle), catalog, as_of)
    return items.join(get_accession_years(catalog), "item_id", "left")


def _access_count_columns() -> list[Column]:
    has_content = col("has_content")
    is_embargoed = col("embargo_until").isNotNull()
    return [
        count_if(has_content & ~is_embargoed).alias("open_items"),
        count_if(is_embargoed).alias("embargoed_items"),
        count_if(~has_content).alias("metadata_only_items"),
        count("*").alias("total_items"),
    ]


def _year_count_columns(year: str) -> list[Column]:
    has_content = col("has_content")
    in_year = col("accession_year") == year
    return [
        count_if(in_year & ~has_content).alias("year_metadata_only"),
        count_if(in_year & has_content).alias("year_with_content"),
    ]
