"""File requests from the application logs, joined with embargoes and checksum findings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from stackwarden.catalog.items import get_file_embargoes
from stackwarden.catalog.model import Catalog
from stackwarden.functions.text import (
    regexp_extract_or_null,
    trim_and_lower,
    parse_unsigned_bigint,
)
from stackwarden.functions.times import application_time
from stackwarden.logs.activity import acting_user
from stackwarden.logs.lines import LINE_KEY
from stackwarden.operators.frames import with_computed
from stackwarden.operators.joins import skew_join

_REQUEST_MARKER = ":view_bitstream:bitstream_id="
# Username that the application logs for unauthenticated users.
_ANONYMOUS = "anonymous"


def file_requests(lines: DataFrame) -> DataFrame:
    """Extract each request's line key, `ts`, `bitstream_id` and `account`, keeping duplicates."""
    parsed = with_computed(
        lines.where(col("line").contains(_REQUEST_MARKER)),
        ts=application_time("line"),
        bitstream_id=parse_unsigned_bigint(
            regexp_extract_or_null("line", rf"{_REQUEST_MARKER}([0-9]+)\z")
        ),
    )
    requests = parsed.dropna(subset=["ts", "bitstream_id"])
    return requests.select(
        *LINE_KEY, "ts", "bitstream_id", trim_and_lower(acting_user()).alias("account")
    )


def embargo_breaches(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Find files that anonymous users requested before the file's embargo end date."""
    return (
        skew_join(requests, get_file_embargoes(catalog), "bitstream_id")
        .where((to_date("ts") < col("embargo_until")) & (col("account") == _ANONYMOUS))
        .distinct()
        .groupBy("bitstream_id", "embargo_until")
        .agg(*_request_aggregates())
    )


def with_request_stats(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each file's request count and first and last request times. `files` must be distinct."""
    matched_requests = skew_join(
        requests.drop("account"), files, "bitstream_id", "left_semi"
    ).distinct()
    request_stats = matched_requests.groupBy("bitstream_id").agg(*_request_aggregates())
    return files.join(request_stats, "bitstream_id", "left").fillna({"requests": 0})


def _request_aggregates() -> list[Column]:
    return [
        count("*").alias("requests"),
        F.min("ts").alias("first_request"),
        F.max("ts").alias("last_request"),
    ]
