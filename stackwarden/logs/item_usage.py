"""Item usage metrics, computed from the page views and downloads in the application logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    lit,
    to_date,
    trunc,
    zeroifnull,
)

from stackwarden.catalog.handles import get_handles
from stackwarden.catalog.items import get_content_links
from stackwarden.catalog.model import Catalog
from stackwarden.codes import ResourceType
from stackwarden.functions.text import regexp_extract_or_null, parse_unsigned_bigint
from stackwarden.functions.times import application_time
from stackwarden.logs.lines import LINE_KEY
from stackwarden.operators.frames import union_by_name, with_computed
from stackwarden.operators.joins import salted_join, skew_join
from stackwarden.operators.unions import union_totals
from stackwarden.workspace import materialize

_VIEW_MARKER = ":view_item:handle="
_DOWNLOAD_MARKER = ":view_bitstream:bitstream_id="
_COUNT_COLUMNS = ("views", "downloads", "sessions")


def monthly_item_usage(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return `item_id, usage_month, collection_id, views, downloads, sessions` per item and month.

    Session counts are exact. A download counts once for every existing item that has the file in a
    content bundle. Requests that match no item are counted under a null id. Requests are
    pre-aggregated per page or bundle before the join to items, to avoid fan-out on shared bundles.
    """
    items = catalog["item"].select(
        "item_id", col("owning_collection").alias("collection_id")
    )
    pages = skew_join(
        get_handles(catalog, ResourceType.ITEM), items, "item_id", "left_semi"
    )
    pages = pages.withColumns(
        {"target": _page_key("handle"), "set_id": _page_key("item_id")}
    )
    bundles = salted_join(catalog["item2bundle"], items, "item_id", "id", "left_semi")
    bundles = materialize(
        bundles.withColumn("set_id", _bundle()).dropna(subset="set_id")
    )
    links = materialize(get_content_links(catalog, "bundle2bitstream"))
    files = salted_join(
        links, bundles.select("bundle_id").distinct(), "bundle_id", "id"
    ).select(_file_key("bitstream_id").alias("target"), _bundle().alias("set_id"))
    target_to_set = union_by_name([pages.select(*files.columns), files.distinct()])
    requests = materialize(_count_requests(lines))
    joined_requests = materialize(
        salted_join(requests, target_to_set, "target", "session", "left")
    )

    is_matched = col("set_id").isNotNull()
    usage = union_totals(
        union_by_name([pages, bundles]).select(col("item_id").alias("owner"), "set_id"),
        _usage_set_elements(joined_requests.where(is_matched)),
        ["usage_month"],
        **{col_name: (F.sum, col_name) for col_name in _COUNT_COLUMNS},
    )
    matched = usage.withColumnRenamed("owner", "item_id").join(items, "item_id")
    sessions = count_distinct("session").alias("sessions")
    unmatched = (
        joined_requests.where(~is_matched)
        .groupBy("usage_month")
        .agg(*_request_totals(), sessions)
    )
    counts = (zeroifnull(col_name).alias(col_name) for col_name in _COUNT_COLUMNS)
    return union_by_name([matched, unmatched]).select(
        "item_id", "usage_month", "collection_id", *counts
    )


def _usage_set_elements(requests: DataFrame) -> DataFrame:
    """Return monthly set elements per page or bundle: targets with request counts, and sessions."""
    targets = requests.groupBy("set_id", "usage_month", col("target").alias("element"))
    sessions = requests.select(
        "set_id", "usage_month", col("session").alias("element")
    ).dropna()
    return union_by_name(
        [targets.agg(*_request_totals()), sessions.withColumn("sessions", lit(1))]
    )


def _request_totals() -> list[Column]:
    return [F.sum("views").alias("views"), F.sum("downloads").alias("downloads")]


def _count_requests(lines: DataFrame) -> DataFrame:
    """Count `views` and `downloads` by `target`, `usage_month` and `session`."""
    line = col("line")
    parsed = with_computed(
        lines.where(line.contains(_VIEW_MARKER) | line.contains(_DOWNLOAD_MARKER)),
        usage_month=trunc(to_date(application_time(line)), "month"),
        session=concat(
            lit("session "), regexp_extract_or_null(line, ":session_id=([^:]+):")
        ),
        page=_page_key(regexp_extract_or_null(line, f"{_VIEW_MARKER}(.*)")),
        digits=regexp_extract_or_null(line, rf"{_DOWNLOAD_MARKER}([0-9]+)\z"),
    )
    # An id that overflows bigint falls back to its raw digits, so it matches no file.
    bitstream_id = coalesce(
        parse_unsigned_bigint(col("digits")).cast("string"), "digits"
    )
    is_view = col("kind") == "page"
    return (
        parsed.withColumn("file", _file_key(bitstream_id))
        .unpivot(
            [*LINE_KEY, "usage_month", "session"], ["page", "file"], "kind", "target"
        )
        .dropna(subset=["usage_month", "target"])
        .distinct()
        .groupBy("target", "usage_month", "session")
        .agg(count_if(is_view).alias("views"), count_if(~is_view).alias("downloads"))
    )


def _page_key(identifier: Column | str) -> Column:
    return concat(lit("page "), identifier)


def _file_key(bitstream_id: Column | str) -> Column:
    return concat(lit("file "), bitstream_id)


def _bundle() -> Column:
    return concat(lit("bundle "), "bundle_id")
