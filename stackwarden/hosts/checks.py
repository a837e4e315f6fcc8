"""Helpers for host checks, which have one row per command run with its exit code and full output.

A check can be delivered more than once, producing identical rows. Jobs parse before they
deduplicate to avoid shuffling the large raw output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, substring

from stackwarden.functions.times import seconds_between, time_bucket

CHECK_COLUMNS = ("check_id", "host", "ts")


def filter_by_tool(checks: DataFrame, tool: str) -> DataFrame:
    """Filter checks to one tool: 'df', 'netstat', 'probe' or 'page'."""
    return checks.where(col("tool") == tool)


def format_check_time(length: int = 19) -> Column:
    """Format `ts` for a notice as '2025-01-06 19:05:03', truncated to `length` without rounding."""
    return substring(col("ts").cast("string"), 1, length)


def find_check_gaps(checks: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Find gaps over `max_gap_seconds` per host and tool. Ongoing gaps have a null `next_seen`.

    Such a gap cannot fit inside a time bucket of that width, so checks are pre-aggregated to one
    row per bucket before the window function runs.
    """
    buckets = checks.groupBy(
        "host", "tool", time_bucket(col("ts"), max_gap_seconds)
    ).agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    next_seen = lead("first_seen").over(
        Window.partitionBy("host", "tool").orderBy("first_seen")
    )
    latest_ts = checks.agg(F.max("ts")).scalar()
    gap_seconds = seconds_between(col("last_seen"), coalesce("next_seen", latest_ts))
    return (
        buckets.select("host", "tool", "last_seen", next_seen.alias("next_seen"))
        .where(gap_seconds > max_gap_seconds)
        .withColumn("gap_seconds", gap_seconds.cast("bigint"))
    )
