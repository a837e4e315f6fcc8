"""Job registry and shared helpers for reading inputs and publishing reports."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stackwarden.catalog.layout import Layout, upgrade_layout
from stackwarden.catalog.model import Catalog
from stackwarden.logs.lines import APPLICATION_LOG, LogNames, is_log_kind
from stackwarden.sinks.store import Store, Table
from stackwarden.sinks.text import CsvFormat, write_csv
from stackwarden.sources.export import ExportedCatalog
from stackwarden.sources.log_files import read_log_files
from stackwarden.sources.snapshot import read_snapshot
from stackwarden.sources.tables import read_table
from stackwarden.workspace import materialize, output_folder

JobFunction = Callable[..., DataFrame]
LogFiles = Sequence[str]


class Job(NamedTuple):
    """A job function and its required CLI options."""

    run: JobFunction
    required: Sequence[str]


JOBS: dict[str, Job] = {}


def job(required: Sequence[str] = ()) -> Callable[[JobFunction], JobFunction]:
    """Register the decorated function as a CLI job under its function name."""

    def register(func: JobFunction) -> JobFunction:
        JOBS[func.__name__] = Job(func, required)
        return func

    return register


def open_catalog(
    spark: SparkSession, data_dir: str, layout: Layout = Layout.CURRENT
) -> Catalog:
    """Load the catalog from a snapshot or an export, upgrading it if `layout` is legacy."""
    catalog = read_snapshot(spark, data_dir) or ExportedCatalog(spark, data_dir)
    return upgrade_layout(catalog) if Layout(layout) is Layout.LEGACY else catalog


def open_logs(
    spark: SparkSession,
    data_dir: str,
    log_files: LogFiles,
    log_names: LogNames,
    kinds: Sequence[str] | None = (APPLICATION_LOG,),
) -> DataFrame:
    """Read log lines from `log_files`, falling back to the `log_line` table.

    The `kinds` filter applies only to the table and is skipped if empty or None.
    """
    if log_files:
        return read_log_files(spark, log_files)
    lines = read_table(spark, data_dir, "log_line")
    return lines.where(is_log_kind(log_names, *kinds)) if kinds else lines


def publish_csv(report: DataFrame, out: str | None, csv_format: CsvFormat) -> DataFrame:
    """Materialize a report, write it as CSV and return the materialized DataFrame."""
    report = materialize(report)
    write_csv(report, output_folder(report.sparkSession, out), csv_format)
    return report


def publish_table(df: DataFrame, out: str | None, table: Table) -> DataFrame:
    """Overwrite `table` with `df` and return the stored copy."""
    spark = df.sparkSession
    with Store(spark, output_folder(spark, out), [table]).update(
        replace=True
    ) as update:
        return update.write(table, df)
