"""Jobs that process the collected output of scheduled host checks."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stackwarden.functions.times import SECONDS_PER_DAY
from stackwarden.hosts import (
    checks,
    connections,
    disks,
    outbox,
    probes,
    triage,
    versions,
)
from stackwarden.hosts.connections import SocketFilter
from stackwarden.hosts.disks import Thresholds
from stackwarden.logs.lines import (
    APPLICATION_LOG,
    CONTAINER_LOG,
    LOG_NAMES,
    RENDERER_LOG,
    LogNames,
)
from stackwarden.logs.servers import container_restarts, logged_errors
from stackwarden.plans import site
from stackwarden.plans.common import LogFiles, job, open_logs, publish_table
from stackwarden.sinks.text import write_notices
from stackwarden.sources.tables import read_table
from stackwarden.workspace import materialize, output_folder


@job()
def disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw disk listings into one typed record per mount and check."""
    return disks.parse_disk_usage(_read_host_checks(spark, data_dir))


@job()
def disk_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: str = site.MOUNT_THRESHOLDS,
    default_threshold: int = site.DISK_THRESHOLD,
    out: str | None = None,
) -> DataFrame:
    """Alert on mounts above their usage threshold, writing one notice per check with alerts.

    `thresholds` contains one 'mount percent' line for each mount that overrides the default.
    """
    disk_thresholds = Thresholds.parse(thresholds, default_threshold)
    alerts = materialize(
        disks.build_disk_alerts(disk_usage(spark, data_dir), disk_thresholds)
    )
    write_notices(disks.build_alert_notices(alerts), output_folder(spark, out))
    return alerts


@job()
def disk_full_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a usage trend for each mount and forecast the number of days until it is full."""
    return disks.forecast_disk_full(disk_usage(spark, data_dir))


@job()
def app_connections(
    spark: SparkSession,
    data_dir: str,
    *,
    program: str = site.PROGRAM,
    address: str = site.DATABASE_ADDRESS,
) -> DataFrame:
    """Extract the application's database connections from raw socket listings."""
    return connections.parse_app_connections(
        _read_host_checks(spark, data_dir), SocketFilter(program, address)
    )


@job()
def connection_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    program: str = site.PROGRAM,
    address: str = site.DATABASE_ADDRESS,
) -> DataFrame:
    """Count the database connections in each socket listing by state and by process."""
    return connections.count_connections(
        _read_host_checks(spark, data_dir), SocketFilter(program, address)
    )


@job()
def connection_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    program: str = site.PROGRAM,
    address: str = site.DATABASE_ADDRESS,
    limit: int = site.CONNECTION_LIMIT,
    expected: int = site.EXPECTED_CONNECTIONS,
    other_services: Sequence[int] = site.OTHER_CONNECTIONS,
    out: str | None = None,
) -> DataFrame:
    """Write a database connection report per socket listing, warning when `limit` is exceeded."""
    counts = materialize(
        connection_counts(spark, data_dir, program=program, address=address)
    )
    alerts = connections.connection_alerts(counts, limit, expected, other_services)
    write_notices(
        connections.build_connection_notices(alerts, counts, limit),
        output_folder(spark, out),
    )
    return alerts


@job()
def connection_headroom(
    spark: SparkSession,
    data_dir: str,
    *,
    program: str = site.PROGRAM,
    address: str = site.DATABASE_ADDRESS,
    ceiling: int = site.CONNECTION_CEILING,
    risk_mark: int = site.CONNECTION_RISK_MARK,
    other_services: Sequence[int] = site.OTHER_CONNECTIONS,
) -> DataFrame:
    """Compute the database server's remaining connection capacity at each check."""
    readings = _load_connection_readings(spark, data_dir, program, address)
    return connections.compute_connection_headroom(
        readings, ceiling, risk_mark, other_services
    )


@job()
def connection_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    program: str = site.PROGRAM,
    address: str = site.DATABASE_ADDRESS,
) -> DataFrame:
    """Estimate typical and peak connection count quantiles per host to help set limits."""
    return connections.estimate_connection_quantiles(
        _load_connection_readings(spark, data_dir, program, address)
    )


@job(required=["train_until"])
def connection_baseline_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    program: str = site.PROGRAM,
    address: str = site.DATABASE_ADDRESS,
    train_until: datetime = site.BASELINE_UNTIL,
    max_score: float = 5.0,
    out: str | None = None,
) -> DataFrame:
    """Fit and save each host's baseline connection count, and flag anomalies in later readings."""
    readings = _load_connection_readings(spark, data_dir, program, address)
    fitted_baselines = connections.fit_baselines(readings, train_until)
    baselines = publish_table(fitted_baselines, out, connections.BASELINES)
    return connections.detect_baseline_anomalies(
        readings, baselines, train_until, max_score
    )


@job()
def restart_connection_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    program: str = site.PROGRAM,
    address: str = site.DATABASE_ADDRESS,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Measure how many database connections were released by each web container restart."""
    lines = open_logs(spark, data_dir, log_files, log_names, [CONTAINER_LOG])
    readings = _load_connection_readings(spark, data_dir, program, address)
    return connections.compare_connections_around_restarts(
        container_restarts(lines), readings
    )


@job()
def url_failures(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Number the failed URL probes within each run and write one notice per run with failures."""
    failures = materialize(probes.get_url_failures(_read_host_checks(spark, data_dir)))
    runs = probes.get_probe_runs(_read_host_checks(spark, data_dir))
    write_notices(
        probes.build_failure_notices(failures, runs), output_folder(spark, out)
    )
    return failures


@job()
def url_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed probes of a URL into outages with start and recovery times."""
    return probes.find_url_outages(_read_host_checks(spark, data_dir))


@job()
def outage_triage(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: str = site.MOUNT_THRESHOLDS,
    default_threshold: int = site.DISK_THRESHOLD,
    program: str = site.PROGRAM,
    address: str = site.DATABASE_ADDRESS,
    limit: int = site.CONNECTION_LIMIT,
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Count the restarts, errors, disk and connection warnings on a host around each outage."""
    host_checks = _read_host_checks(spark, data_dir)
    disk_thresholds = Thresholds.parse(thresholds, default_threshold)
    container_logs = open_logs(spark, data_dir, (), log_names, [CONTAINER_LOG])
    service_logs = open_logs(
        spark, data_dir, (), log_names, [APPLICATION_LOG, RENDERER_LOG]
    )
    events = {
        "restarts": container_restarts(container_logs).withColumnRenamed(
            "restart_ts", "ts"
        ),
        "error_lines": logged_errors(service_logs),
        "disk_warnings": disks.build_disk_alerts(
            disks.parse_disk_usage(host_checks), disk_thresholds
        ),
        "connection_warnings": connections.find_overloads(
            host_checks, SocketFilter(program, address), limit
        ),
    }
    return triage.count_in_windows(
        materialize(probes.get_outage_windows(host_checks)), events
    )


@job()
def url_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each URL's daily and seven-day availability across all probing hosts."""
    return probes.compute_url_availability(_read_host_checks(spark, data_dir))


@job()
def generator_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the software version from each fetched page's generator tag."""
    return versions.extract_generator_versions(_read_host_checks(spark, data_dir))


@job(required=["out"])
def version_history(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Merge page fetches into the per-site software version history stored in `out`."""
    return versions.merge_version_history(
        _read_host_checks(spark, data_dir), output_folder(spark, out)
    )


@job()
def missed_checks(
    spark: SparkSession, data_dir: str, *, max_gap_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find gaps in each host's check runs so missing data is not mistaken for a healthy host."""
    return checks.find_check_gaps(_read_host_checks(spark, data_dir), max_gap_seconds)


@job(required=["recipients", "out"])
def notice_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    recipients: Mapping[str, str] = site.RECIPIENTS,
    thresholds: str = site.MOUNT_THRESHOLDS,
    default_threshold: int = site.DISK_THRESHOLD,
    program: str = site.PROGRAM,
    address: str = site.DATABASE_ADDRESS,
    limit: int = site.CONNECTION_LIMIT,
    expected: int = site.EXPECTED_CONNECTIONS,
    other_services: Sequence[int] = site.OTHER_CONNECTIONS,
    out: str | None = None,
) -> DataFrame:
    """Write the notices for all disk, connection and URL checks to the outbox for a mailer.

    `recipients` maps each notice kind ('disk', 'connections' and 'url') to its email addresses.
    """
    host_checks = _read_host_checks(spark, data_dir)
    disk_thresholds = Thresholds.parse(thresholds, default_threshold)
    disk_usage_alerts = materialize(
        disks.build_disk_alerts(disks.parse_disk_usage(host_checks), disk_thresholds)
    )
    counts = materialize(
        connections.count_connections(host_checks, SocketFilter(program, address))
    )
    conn_alerts = connections.connection_alerts(counts, limit, expected, other_services)
    drafts = {
        "disk": outbox.build_disk_drafts(disk_usage_alerts),
        "connections": outbox.build_connection_drafts(conn_alerts, counts, limit),
        "url": outbox.build_url_drafts(
            probes.get_url_failures(host_checks), probes.get_probe_runs(host_checks)
        ),
    }
    return outbox.publish_to_outbox(drafts, recipients, output_folder(spark, out)).drop(
        "recipients"
    )


def _read_host_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_check")


def _load_connection_readings(
    spark: SparkSession, data_dir: str, program: str, address: str
) -> DataFrame:
    return connections.get_connection_readings(
        _read_host_checks(spark, data_dir), SocketFilter(program, address)
    )
