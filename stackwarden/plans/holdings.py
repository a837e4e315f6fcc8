"""Jobs that report on repository holdings and published items."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stackwarden.catalog import handles, items, statistics
from stackwarden.catalog.layout import Layout
from stackwarden.codes import ResourceType
from stackwarden.plans import site
from stackwarden.plans.common import job, open_catalog, publish_csv


@job()
def repository_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = site.AS_OF,
    year: str | None = None,
    collection_handle: str | None = None,
    layout: Layout = Layout.CURRENT,
    out: str | None = None,
) -> DataFrame:
    """Write an annual CSV report counting published items that are open, embargoed or lack files.

    Two of the counts cover only items accessioned in `year`, which defaults to the year of the
    date 40 days before `as_of`.
    """
    catalog = open_catalog(spark, data_dir, layout)
    report = statistics.repository_stats(catalog, as_of, year, collection_handle)
    return publish_csv(report, out, statistics.REPOSITORY_STATS_CSV)


@job(required=["year", "collection_handle"])
def repository_stats_legacy_layout(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = site.AS_OF,
    year: str = site.LEGACY_YEAR,
    collection_handle: str = site.EXPORTED_COLLECTION,
    layout: Layout = Layout.LEGACY,
    out: str | None = None,
) -> DataFrame:
    """Write one collection's annual report for a past year from a catalog in the legacy layout."""
    filters = {"as_of": as_of, "year": year, "collection_handle": collection_handle}
    return repository_stats(spark, data_dir, **filters, layout=layout, out=out)


@job()
def repository_stats_by_collection(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = site.AS_OF,
    year: str | None = None,
    layout: Layout = Layout.CURRENT,
) -> DataFrame:
    """Compute the annual report counts for every collection in one run."""
    return statistics.stats_by_collection(
        open_catalog(spark, data_dir, layout), as_of, year
    )


@job()
def repository_growth_by_year(
    spark: SparkSession, data_dir: str, *, layout: Layout = Layout.CURRENT
) -> DataFrame:
    """Report yearly growth in published items, with and without content."""
    return statistics.growth_by_year(open_catalog(spark, data_dir, layout))


@job()
def embargo_release_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = site.AS_OF,
    layout: Layout = Layout.CURRENT,
) -> DataFrame:
    """Report the months in which each collection's embargoed items become fully open access."""
    return statistics.build_embargo_release_calendar(
        open_catalog(spark, data_dir, layout), as_of
    )


@job()
def grant_open_access(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = site.AS_OF,
    layout: Layout = Layout.CURRENT,
) -> DataFrame:
    """Report open access coverage of each grant's published items."""
    return statistics.summarize_open_access_by_grant(
        open_catalog(spark, data_dir, layout), as_of
    )


@job()
def published_items(
    spark: SparkSession,
    data_dir: str,
    *,
    collection_handle: str | None = None,
    url_prefix: str = handles.URL_PREFIX,
) -> DataFrame:
    """List published items with their handle and public URL."""
    return items.published_items(
        open_catalog(spark, data_dir), collection_handle, url_prefix
    )


@job()
def items_with_content(
    spark: SparkSession, data_dir: str, *, layout: Layout = Layout.CURRENT
) -> DataFrame:
    """List items that have non-deleted original files, with a count of those files."""
    return items.get_items_with_content(open_catalog(spark, data_dir, layout))


@job()
def embargoed_items(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = site.AS_OF,
    layout: Layout = Layout.CURRENT,
) -> DataFrame:
    """List items that have an embargoed original file, with their latest embargo end date."""
    return items.embargoed_items(open_catalog(spark, data_dir, layout), as_of)


@job()
def accession_years(
    spark: SparkSession, data_dir: str, *, year: str | None = None
) -> DataFrame:
    """Return the year each item was first added to the repository."""
    return items.get_accession_years(open_catalog(spark, data_dir), year)


@job()
def collection_items(
    spark: SparkSession,
    data_dir: str,
    *,
    collection_handle: str | None = None,
    collection_name: str | None = None,
    keep_withdrawn: bool = False,
    layout: Layout = Layout.CURRENT,
) -> DataFrame:
    """List the items in one or all collections, marking each as mapped or owned."""
    catalog = open_catalog(spark, data_dir, layout)
    links = items.get_collection_item_links(catalog, collection_handle, collection_name)
    return items.get_collection_items(catalog, links, keep_withdrawn)


@job()
def attach_handles(
    spark: SparkSession,
    data_dir: str,
    *,
    resource_type: ResourceType = ResourceType.ITEM,
    url_prefix: str = handles.URL_PREFIX,
    strict: bool = False,
) -> DataFrame:
    """List all resources of one type with their handle and URL, to identify missing handles."""
    catalog = open_catalog(spark, data_dir)
    resources = catalog.existing(resource_type)
    return handles.attach_handles(resources, catalog, resource_type, url_prefix, strict)
