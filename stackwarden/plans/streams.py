"""Streaming jobs over logs and host checks.

Each job stores its checkpoint and tables in `out` and resumes from there, so no file is read twice.
It processes the available files and returns the result, or keeps running if `every` sets a trigger
interval such as '1 minute'. Late-arriving rows are never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stackwarden.hosts.connections import SocketFilter
from stackwarden.hosts.disks import Thresholds
from stackwarden.logs.activity import EVENT_KINDS
from stackwarden.logs.lines import APPLICATION_LOG, LOG_NAMES, LogNames, is_log_kind
from stackwarden.plans import site
from stackwarden.plans.common import job, open_catalog
from stackwarden.sources.log_files import stream_log_listings
from stackwarden.sources.tables import stream_table
from stackwarden.streaming import activity, hosts, ingest, lineage
from stackwarden.workspace import output_folder


@job(required=["out"])
def log_ingest_stream(
    spark: SparkSession,
    log_dir: str,
    *,
    pattern: str = "*",
    log_names: LogNames = LOG_NAMES,
    every: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Ingest new rotated logs exactly once into the `log_line` table in the data folder `out`.

    `log_dir` has one folder per host. Each file is read once, so move it in atomically and use
    `pattern` to exclude logs still being written. Returns the table, with line numbers as `seq`.
    """
    listings = stream_log_listings(spark, log_dir, pattern)
    lines = ingest.ingest_log_files(
        listings, output_folder(spark, out), log_names, every
    )
    return lines.select(
        "host", "file_name", lines["line_no"].alias("seq"), "log_kind", "line"
    )


@job(required=["out"])
def user_activity_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    kinds: Sequence[str] = EVENT_KINDS,
    log_names: LogNames = LOG_NAMES,
    every: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Extract logins, failed logins, registrations and deposit logins as log files arrive."""
    lines = _stream_application_lines(spark, data_dir, log_names)
    return activity.append_activity(lines, kinds, output_folder(spark, out), every)


@job(required=["out"])
def failed_login_alert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    min_failures: int = 5,
    log_names: LogNames = LOG_NAMES,
    every: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Emit an alert when an account reaches `min_failures` failed logins in a ten-minute window."""
    lines = _stream_application_lines(spark, data_dir, log_names)
    alerts = activity.failed_login_alerts(lines, min_failures)
    return alerts.run(output_folder(spark, out), every)


@job(required=["out"])
def last_login_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    log_names: LogNames = LOG_NAMES,
    every: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Upsert each account's first and latest login into a table used for account cleanup."""
    lines = _stream_application_lines(spark, data_dir, log_names)
    logins = activity.last_logins(lines)
    return logins.run(output_folder(spark, out), every)


@job(required=["out"])
def user_session_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = 1800,
    log_names: LogNames = LOG_NAMES,
    every: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Sessionize incoming log lines, reporting each session's length and whether it had a login."""
    lines = _stream_application_lines(spark, data_dir, log_names)
    sessions = activity.visits(lines, gap_seconds)
    return sessions.run(output_folder(spark, out), every)


@job(required=["out"])
def removal_deletion_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = 3600,
    log_names: LogNames = LOG_NAMES,
    every: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Match each file removal event to its deletion event to detect incomplete removals."""
    lines = _stream_application_lines(spark, data_dir, log_names)
    pairs = lineage.removals_with_deletions(lines, within_seconds)
    return pairs.run(output_folder(spark, out), every)


@job(required=["out"])
def trace_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    log_names: LogNames = LOG_NAMES,
    every: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Maintain a lookup table of each logged file's bundle and item, so traces need no rescan."""
    lines = _stream_application_lines(spark, data_dir, log_names)
    traces = lineage.traces(lines, open_catalog(spark, data_dir))
    return traces.run(output_folder(spark, out), every)


@job(required=["out"])
def disk_alert_change_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: str = site.MOUNT_THRESHOLDS,
    default_threshold: int = site.DISK_THRESHOLD,
    every: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Report when a mount's disk alert fires and clears, instead of repeating it at each check."""
    parsed_thresholds = Thresholds.parse(thresholds, default_threshold)
    changes = hosts.disk_alert_changes(
        stream_table(spark, data_dir, "host_check"), parsed_thresholds
    )
    return changes.run(output_folder(spark, out), every)


@job(required=["out"])
def database_load_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    program: str = site.PROGRAM,
    address: str = site.DATABASE_ADDRESS,
    limit: int = site.CONNECTION_LIMIT,
    every: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Track the hourly total of database connections across all hosts."""
    checks = stream_table(spark, data_dir, "host_check")
    load = hosts.database_load(checks, SocketFilter(program, address), limit)
    return load.run(output_folder(spark, out), every)


def _stream_application_lines(
    spark: SparkSession, data_dir: str, log_names: LogNames
) -> DataFrame:
    return stream_table(spark, data_dir, "log_line").where(
        is_log_kind(log_names, APPLICATION_LOG)
    )
