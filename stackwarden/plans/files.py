"""Jobs for the lineage, integrity and storage usage of deposited files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stackwarden.assets import fixity, storage
from stackwarden.catalog.handles import URL_PREFIX
from stackwarden.catalog.layout import Layout
from stackwarden.catalog.model import Catalog
from stackwarden.logs import downloads, item_usage, lifecycle, tracing
from stackwarden.logs.ledger import append_new_rows
from stackwarden.logs.lines import LOG_NAMES, LogNames
from stackwarden.operators.frames import literal_rows
from stackwarden.plans.common import LogFiles, job, open_catalog, open_logs
from stackwarden.sinks.store import Store
from stackwarden.sources.asset_files import (
    ChecksumAlgorithm,
    folder_checksums,
    table_checksums,
)
from stackwarden.sources.tables import read_table
from stackwarden.workspace import materialize, output_folder


@job()
def lifecycle_events(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
    out: str | None = None,
) -> DataFrame:
    """Load file and bundle lifecycle events into a table that tracing jobs read via `events_dir`.

    The load is idempotent: log lines already in the table are skipped.
    """
    lines = open_logs(spark, data_dir, log_files, log_names)
    events = lifecycle.lifecycle_events(lines)
    store = Store(spark, output_folder(spark, out), [lifecycle.EVENTS])
    with store.update() as update:
        append_new_rows(update, lifecycle.EVENTS, events)
    return store.current().read(lifecycle.EVENTS)


@job()
def trace_bitstreams(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Sequence[str] = (),
    ids_table: str | None = None,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
    events_dir: str | None = None,
    url_prefix: str = URL_PREFIX,
) -> DataFrame:
    """Trace files back to their bundle, item and URL using the logs.

    Traces the given `ids` or the `bitstream_id` column of the Parquet table `ids_table`. Defaults
    to all deleted files.
    """
    catalog = open_catalog(spark, data_dir)
    target_ids = _files_to_trace(spark, catalog, ids, ids_table)
    events = _load_events(spark, data_dir, log_files, log_names, events_dir)
    events = materialize(events.drop("ts", "line"))
    return tracing.trace_bitstreams(target_ids, events, catalog, url_prefix)


@job()
def trace_evidence(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Sequence[str] = (),
    ids_table: str | None = None,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
    events_dir: str | None = None,
) -> DataFrame:
    """Return the log lines supporting each `trace_bitstreams` result, for manual verification."""
    target_ids = _files_to_trace(spark, open_catalog(spark, data_dir), ids, ids_table)
    events = _load_events(spark, data_dir, log_files, log_names, events_dir)
    events = materialize(events.drop("ts"))
    return tracing.trace_evidence(target_ids, events)


@job()
def resolve_bundles(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
    events_dir: str | None = None,
) -> DataFrame:
    """Resolve the status and bundle of each file in the logs."""
    evidence = tracing.file_clues(
        _load_events(spark, data_dir, log_files, log_names, events_dir)
    )
    return tracing.resolve_bundles(evidence).select(
        "bitstream_id", "status", "bundle_id"
    )


@job()
def resolve_items(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
    events_dir: str | None = None,
) -> DataFrame:
    """Resolve each bundle in the logs to its item and report the match source (log or catalog)."""
    events = _load_events(spark, data_dir, log_files, log_names, events_dir)
    events = materialize(events.drop("ts", "line"))
    bundles = events.select("bundle_id").dropna().distinct()
    links = open_catalog(spark, data_dir)["item2bundle"]
    return tracing.resolve_items(bundles, tracing.bundle_clues(events), links)


@job()
def removal_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
    events_dir: str | None = None,
) -> DataFrame:
    """Count removed files by user, collection and day."""
    events = materialize(
        _load_events(spark, data_dir, log_files, log_names, events_dir)
    )
    return tracing.removal_audit(events, open_catalog(spark, data_dir))


@job()
def link_log_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
    events_dir: str | None = None,
) -> DataFrame:
    """Replay logged file additions and removals, and report mismatches with the catalog."""
    events = _load_events(spark, data_dir, log_files, log_names, events_dir)
    return tracing.link_log_reconciliation(events, open_catalog(spark, data_dir))


@job()
def fixity_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    algorithm: ChecksumAlgorithm = ChecksumAlgorithm.MD5,
    combined: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Verify every file's checksum; write reports of changed and missing files and a run summary.

    Reads files from `store_dir` if set, otherwise from the `asset_file` table. `combined` adds a
    report covering both changed and missing files.
    """
    bitstream = open_catalog(spark, data_dir)["bitstream"]
    return fixity.run_audit(
        bitstream,
        lambda: _compute_checksums(bitstream, data_dir, store_dir, algorithm),
        output_folder(spark, out),
        combined,
    )


@job()
def fixity_repair_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    algorithm: ChecksumAlgorithm = ChecksumAlgorithm.MD5,
    out: str | None = None,
) -> DataFrame:
    """Match damaged files to intact copies and list the files to copy or restore from backup.

    No stored files are modified. With `store_dir`, only files in the catalog are candidate copies.
    """
    bitstream = open_catalog(spark, data_dir)["bitstream"]
    checksums = _compute_checksums(bitstream, data_dir, store_dir, algorithm)
    plan = materialize(
        fixity.build_repair_plan(
            bitstream, checksums, ChecksumAlgorithm(algorithm).digits
        )
    )
    fixity.write_repair_lists(plan, output_folder(spark, out))
    return plan


@job()
def fixity_incident_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    algorithm: ChecksumAlgorithm = ChecksumAlgorithm.MD5,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
    events_dir: str | None = None,
) -> DataFrame:
    """Trace each changed or missing file to its item and the submitter to contact."""
    catalog = open_catalog(spark, data_dir)
    damaged_files = _damaged_files(catalog["bitstream"], data_dir, store_dir, algorithm)
    events = _load_events(spark, data_dir, log_files, log_names, events_dir)
    events = materialize(events.drop("ts", "line"))
    return fixity.trace_damaged_files(damaged_files, events, catalog)


@job()
def damaged_file_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    algorithm: ChecksumAlgorithm = ChecksumAlgorithm.MD5,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Count the requests for each changed or missing file to prioritize restores."""
    bitstream = open_catalog(spark, data_dir)["bitstream"]
    damaged_files = _damaged_files(bitstream, data_dir, store_dir, algorithm)
    lines = open_logs(spark, data_dir, log_files, log_names)
    requests = downloads.file_requests(lines)
    return downloads.with_request_stats(damaged_files, requests)


@job()
def embargo_breaches(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Find files that were accessed by anonymous users during an active embargo."""
    lines = open_logs(spark, data_dir, log_files, log_names)
    requests = downloads.file_requests(lines)
    return downloads.embargo_breaches(requests, open_catalog(spark, data_dir))


@job()
def item_usage_report(
    spark: SparkSession,
    data_dir: str,
    *,
    layout: Layout = Layout.CURRENT,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Count page views, original file downloads and sessions per item and month."""
    lines = open_logs(spark, data_dir, log_files, log_names)
    return item_usage.monthly_item_usage(lines, open_catalog(spark, data_dir, layout))


@job()
def asset_store_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned, deleted or duplicate files whose storage could be reclaimed."""
    files = read_table(spark, data_dir, "asset_file")
    return storage.find_reclaimable_files(
        files, open_catalog(spark, data_dir)["bitstream"]
    )


@job()
def storage_by_collection_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum non-deleted files and bytes by collection and format to find poorly supported formats."""
    return storage.storage_by_collection_format(open_catalog(spark, data_dir))


def _files_to_trace(
    spark: SparkSession, catalog: Catalog, ids: Sequence[str], ids_table: str | None
) -> DataFrame:
    if ids and ids_table:
        raise ValueError("Give either ids or a table of ids, not both")
    if ids:
        raw_ids = literal_rows(
            spark, "bitstream_id string", [(value,) for value in ids]
        )
        return tracing.bitstream_ids(raw_ids)
    if ids_table:
        return tracing.bitstream_ids(spark.read.parquet(ids_table))
    return catalog["bitstream"].where(col("deleted")).select("bitstream_id")


def _load_events(
    spark: SparkSession,
    data_dir: str,
    log_files: LogFiles,
    log_names: LogNames,
    events_dir: str | None,
) -> DataFrame:
    if not events_dir:
        return lifecycle.lifecycle_events(
            open_logs(spark, data_dir, log_files, log_names)
        )
    snapshot = Store(spark, events_dir, [lifecycle.EVENTS]).current()
    if not snapshot.folders:
        raise FileNotFoundError(f"No events have been loaded into {events_dir}")
    return snapshot.read(lifecycle.EVENTS)


def _damaged_files(
    bitstream: DataFrame,
    data_dir: str,
    store_dir: str | None,
    algorithm: ChecksumAlgorithm,
) -> DataFrame:
    results = fixity.verify_checksums(
        bitstream, _compute_checksums(bitstream, data_dir, store_dir, algorithm)
    )
    return materialize(fixity.get_damaged_files(results))


def _compute_checksums(
    bitstream: DataFrame,
    data_dir: str,
    store_dir: str | None,
    algorithm: ChecksumAlgorithm,
) -> DataFrame:
    if store_dir:
        return folder_checksums(bitstream, store_dir, algorithm)
    return table_checksums(
        read_table(bitstream.sparkSession, data_dir, "asset_file"), algorithm
    )
