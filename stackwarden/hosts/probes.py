"""Compute failures, outages and availability for the URLs that hosts probe."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    format_string,
    ifnull,
    lit,
    struct,
    to_date,
    unix_date,
)

from stackwarden.hosts.checks import CHECK_COLUMNS, format_check_time, filter_by_tool
from stackwarden.operators.joins import skew_join
from stackwarden.operators.ordered import collapse_runs, number_rows
from stackwarden.sinks.text import NOTICE_COLUMNS


def get_url_failures(checks: DataFrame) -> DataFrame:
    """Return probes with a non-zero exit code, numbered from 1 per run in `list_pos` order."""
    detail_columns = [*CHECK_COLUMNS, "description", "url", "timeout_s"]
    failures = filter_by_tool(checks, "probe").where(col("exit_code") != 0)
    failures = failures.select("run_id", "list_pos", *detail_columns).distinct()
    numbered = number_rows(
        failures, ["run_id"], [asc_nulls_last("list_pos"), "check_id"], "number"
    )
    return numbered.select(
        "run_id", col("number").cast("int").alias("failure_no"), *detail_columns
    )


def get_probe_runs(checks: DataFrame) -> DataFrame:
    """Return `run_id, host, ts` for the first probe of each run."""
    first_probe = F.min(struct("ts", "check_id", "host")).alias("first")
    runs = filter_by_tool(checks, "probe").groupBy("run_id").agg(first_probe)
    return runs.select("run_id", "first.host", "first.ts")


def failure_subject() -> Column:
    """Build the subject line for a run's notice, with a timestamp like 'Mon 2025-01-06 19:05'."""
    weekday = date_format(to_date("ts"), "EEE")
    return format_string(
        "URL lookup failure(s) on %s %s", weekday, format_check_time(16)
    )


def build_failure_notices(failures: DataFrame, runs: DataFrame) -> DataFrame:
    """Build notice entries for each run from `get_probe_runs` with rows in `get_url_failures`."""
    details = (
        ifnull(col(column).cast("string"), lit("?"))
        for column in ("description", "url", "timeout_s")
    )
    text = format_string("[%s] %s: %s (time limit %s s)", "failure_no", *details)
    run_failures = skew_join(failures.drop("host", "ts"), runs, "run_id")
    return run_failures.select("run_id", failure_subject(), "failure_no", text).toDF(
        *NOTICE_COLUMNS
    )


def find_url_outages(checks: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed probes per host and URL, with their recovery times."""
    return _find_failure_streaks(checks).select(
        col("first.check_id").alias("first_check_id"),
        "host",
        "url",
        col("first.ts").alias("started"),
        col("last.ts").alias("last_failed"),
        col("next.ts").alias("recovered"),
        col("length").alias("failures"),
    )


def get_outage_windows(checks: DataFrame) -> DataFrame:
    """Return each outage's time window, from the preceding success to the recovery.

    If either is missing, use the outage's first or last failure, respectively.
    """
    return _find_failure_streaks(checks).select(
        col("first.check_id").alias("first_check_id"),
        "host",
        "url",
        coalesce("previous.ts", "first.ts").alias("window_start"),
        coalesce("next.ts", "last.ts").alias("window_end"),
    )


def compute_url_availability(checks: DataFrame) -> DataFrame:
    """Compute the daily and rolling 7-day probe success rates for each URL."""
    daily_counts = (
        _get_probe_outcomes(checks)
        .groupBy("url", to_date("ts").alias("probe_day"))
        .agg(count("*").alias("probes"), count_if("failed").alias("failures"))
    )
    window_7d = (
        Window.partitionBy("url").orderBy(unix_date("probe_day")).rangeBetween(-6, 0)
    )
    probes = col("probes")
    successes = col("probes") - col("failures")
    return daily_counts.withColumns(
        {
            "availability": successes / probes,
            "availability_7d": F.sum(successes).over(window_7d)
            / F.sum(probes).over(window_7d),
        }
    )


def _find_failure_streaks(checks: DataFrame) -> DataFrame:
    streaks = collapse_runs(
        _get_probe_outcomes(checks), ["host", "url"], ["ts", "check_id"], "failed"
    )
    return streaks.where("failed")


def _get_probe_outcomes(checks: DataFrame) -> DataFrame:
    failed = (col("exit_code") != 0).alias("failed")
    return (
        filter_by_tool(checks, "probe")
        .select(*CHECK_COLUMNS, "url", failed)
        .dropna()
        .distinct()
    )
