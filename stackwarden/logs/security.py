"""Brute-force login detection in the application logs. Duplicate lines are counted once."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, count_distinct, inline, lit

from stackwarden.catalog.model import Catalog
from stackwarden.functions.text import regexp_extract_or_null, trim_and_lower
from stackwarden.functions.times import time_bucket
from stackwarden.logs.activity import account_events, is_activity
from stackwarden.logs.lines import LINE_KEY
from stackwarden.operators.frames import with_computed
from stackwarden.operators.joins import skew_join
from stackwarden.operators.timeline import sessionize_slots, aggregate_events_in_window
from stackwarden.workspace import materialize


def failed_login_bursts(
    lines: DataFrame, catalog: Catalog, gap_seconds: int, min_failures: int
) -> DataFrame:
    """Find bursts of failed logins per account, across hosts, with no gap over `gap_seconds`."""
    time_range_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    failure_counts = materialize(
        account_events(lines, ["failed_login"])
        .distinct()
        .groupBy("account", time_bucket(col("ts"), gap_seconds).alias("slot"), "host")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n"),
        )
    )
    slots = sessionize_slots(
        failure_counts.groupBy("account", "slot").agg(*time_range_aggs),
        "account",
        gap_seconds,
    )
    bursts = (
        skew_join(
            failure_counts,
            slots.select("account", "slot", "session_start"),
            ["account", "slot"],
        )
        .groupBy("account", "session_start")
        .agg(
            *time_range_aggs,
            F.sum("n").alias("failures"),
            count_distinct("host").alias("hosts"),
        )
        .where(col("failures") >= min_failures)
        .drop("session_start")
    )
    known_accounts = (
        catalog["eperson"]
        .select(trim_and_lower("email"), lit(True))
        .toDF("account", "known_account")
    )
    return skew_join(bursts, known_accounts.distinct(), "account", "left").fillna(
        {"known_account": False}
    )


def logins_after_failures(
    lines: DataFrame, lookback_seconds: int, min_failures: int
) -> DataFrame:
    """Find logins whose account had at least `min_failures` failures in the lookback window."""
    events = materialize(account_events(lines, ["login", "failed_login"]).distinct())
    is_login = col("event") == "login"
    logins = aggregate_events_in_window(
        events.where(is_login),
        events.where(~is_login),
        "account",
        before=lookback_seconds,
    )
    return logins.where(col("nearby_count") >= min_failures).select(
        *LINE_KEY,
        "account",
        "ts",
        col("nearby_count").alias("recent_failures"),
        col("nearby_last").alias("last_failure"),
    )


def frequent_failure_sources(lines: DataFrame, min_share: float) -> DataFrame:
    """Find IP addresses that account for at least `min_share` of all failed logins.

    The result is approximate, but never includes an address below half of `min_share`.
    A frequent-items sketch with k counters has an error of at most 3.5 / k of the total. It is
    sized to keep the error well under `min_share / 4`, and the cutoff is `0.75 * min_share`.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"Expected a share from 0.001 to 1, got {min_share}")
    failures = (
        lines.where(is_activity(["failed_login"]))
        .transform(
            with_computed, ip_addr=regexp_extract_or_null("line", ":ip_addr=([0-9.]+):")
        )
        .select(*LINE_KEY, "ip_addr")
        .dropna()
        .distinct()
    )
    top_k = lit(math.ceil(2 / min_share))
    max_items_tracked = lit(math.ceil(100 / min_share))
    sketch = failures.agg(
        call_function("approx_top_k", "ip_addr", top_k, max_items_tracked).alias("top"),
        count("*").alias("total"),
    )
    return (
        sketch.select(inline("top").alias("ip_addr", "failures"), "total")
        .where(col("failures") >= col("total") * min_share * 0.75)
        .drop("total")
    )
