"""Jobs that analyze handle server, web container and page renderer logs."""

from pyspark.sql import DataFrame, SparkSession

from stackwarden.logs import servers, templates
from stackwarden.logs.lines import (
    CONTAINER_LOG,
    HANDLE_LOG,
    LOG_NAMES,
    LOG_ORDER,
    RENDERER_LOG,
    LogNames,
)
from stackwarden.plans.common import LogFiles, job, open_logs
from stackwarden.sinks.text import write_lines
from stackwarden.workspace import materialize, output_folder


@job()
def handle_startups(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
    out: str | None = None,
) -> DataFrame:
    """Write the sorted handle server startup lines, which show the configuration loaded."""
    lines = open_logs(spark, data_dir, log_files, log_names, [HANDLE_LOG])
    startups = materialize(lines.where(servers.is_handle_startup()))
    write_lines(startups, output_folder(spark, out), "line", order_by=["line"])
    return startups


@job()
def tomcat_startups(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
    out: str | None = None,
) -> DataFrame:
    """Write the web container's startup lines from current and compressed logs, in log order."""
    lines = open_logs(spark, data_dir, log_files, log_names, [CONTAINER_LOG])
    startups = materialize(lines.where(servers.is_container_startup()))
    write_lines(startups, output_folder(spark, out), "line", LOG_ORDER)
    return startups


@job()
def permission_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Find permission errors in the web container and page renderer logs."""
    lines = open_logs(
        spark, data_dir, log_files, log_names, [CONTAINER_LOG, RENDERER_LOG]
    )
    return lines.where(servers.mentions_permission())


@job()
def permission_errors_by_startup(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Count permission errors after each container startup to detect starts by the wrong user."""
    lines = open_logs(spark, data_dir, log_files, log_names, [CONTAINER_LOG])
    return servers.permission_errors_by_startup(lines)


@job()
def handle_config_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Detect handle server configuration changes between consecutive startups on each host."""
    lines = open_logs(spark, data_dir, log_files, log_names, [HANDLE_LOG])
    return servers.handle_config_changes(lines)


@job()
def log_template_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    min_variants: int = 10,
    rare_share: float = 0.001,
    new_days: int = 7,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Mine message templates from all logs and flag rare or new ones that no search covers."""
    lines = open_logs(spark, data_dir, log_files, log_names, kinds=None)
    return templates.discover_templates(
        lines, min_variants, rare_share, new_days, log_names
    )
