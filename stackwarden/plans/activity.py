"""Jobs that analyze logins and registrations in the application logs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stackwarden.logs import activity, security, usage
from stackwarden.logs.lines import (
    APPLICATION_LOG,
    LOG_NAMES,
    LOG_ORDER,
    LogNames,
    resolve_log_names,
)
from stackwarden.plans import site
from stackwarden.plans.common import LogFiles, job, open_catalog, open_logs
from stackwarden.sinks.store import Store
from stackwarden.sinks.text import write_lines
from stackwarden.workspace import materialize, output_folder


@job()
def monthly_activity_report(
    spark: SparkSession,
    data_dir: str,
    *,
    kinds: Sequence[str] = activity.EVENT_KINDS,
    as_of: datetime = site.AS_OF,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
    out: str | None = None,
) -> DataFrame:
    """Write this month's activity as 'time kind user' lines in log order, one folder per kind."""
    lines = open_logs(spark, data_dir, log_files, log_names)
    if not log_files:
        month_prefix = f"{resolve_log_names(log_names)[APPLICATION_LOG]}.{as_of:%Y-%m}"
        lines = lines.where(col("file_name").startswith(month_prefix))
    report = materialize(activity.activity_report(lines, kinds))
    output_dir = output_folder(spark, out)
    for kind in dict.fromkeys(kinds):
        events = report.where(col("event") == kind)
        write_lines(events, f"{output_dir}/{kind}", "report_line", LOG_ORDER)
    return report


@job()
def login_events(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Extract successful logins with their timestamp and user."""
    lines = open_logs(spark, data_dir, log_files, log_names)
    return activity.activity_events(lines, ["login"])


@job()
def failed_login_events(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Extract failed logins with their timestamp and the attempted email."""
    lines = open_logs(spark, data_dir, log_files, log_names)
    return activity.activity_events(lines, ["failed_login"])


@job()
def autoregister_events(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Extract automatic account registrations with their timestamp and campus login."""
    lines = open_logs(spark, data_dir, log_files, log_names)
    return activity.activity_events(lines, ["autoregister"])


@job()
def sword_login_events(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Extract logins through the SWORD deposit interface with their timestamp and user."""
    lines = open_logs(spark, data_dir, log_files, log_names)
    return activity.activity_events(lines, ["sword_login"])


@job()
def failed_login_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = 600,
    min_failures: int = 5,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Detect bursts of failed logins per account and flag whether the account exists."""
    lines = open_logs(spark, data_dir, log_files, log_names)
    catalog = open_catalog(spark, data_dir)
    return security.failed_login_bursts(lines, catalog, gap_seconds, min_failures)


@job()
def logins_after_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = 900,
    min_failures: int = 3,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Flag logins shortly after repeated failures, which may indicate a brute-force attack."""
    lines = open_logs(spark, data_dir, log_files, log_names)
    return security.logins_after_failures(lines, within_seconds, min_failures)


@job()
def frequent_failure_sources_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.01,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Find the IP addresses that account for a large `share` of all failed logins."""
    lines = open_logs(spark, data_dir, log_files, log_names)
    return security.frequent_failure_sources(lines, share)


@job()
def active_users_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
    out: str | None = None,
) -> DataFrame:
    """Estimate the distinct users per day, per month and overall from stored daily sketches.

    The sketches in `out` are merged incrementally, so later runs need only the new logs.
    """
    store = Store(spark, output_folder(spark, out), [usage.DAILY_USERS])
    lines = open_logs(spark, data_dir, log_files, log_names)
    with store.update(replace=True) as update:
        daily_users = usage.merge_daily_users(update, lines)
    return usage.active_users(daily_users)
