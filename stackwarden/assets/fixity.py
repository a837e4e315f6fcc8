"""Verify stored files against the checksums recorded at deposit."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, translate, when, zeroifnull

from stackwarden.catalog.handles import address, get_handles
from stackwarden.catalog.model import Catalog
from stackwarden.codes import ResourceType
from stackwarden.functions.text import matches
from stackwarden.logs.tracing import (
    bundle_clues,
    lookup_file_lineage,
    resolve_bundles,
    trace_to_items,
)
from stackwarden.operators.frames import literal_rows
from stackwarden.operators.joins import lookup, salted_join, skew_join
from stackwarden.sinks.text import CsvFormat, write_csv
from stackwarden.workspace import materialize

logger = logging.getLogger(__name__)

# Step statuses reported in the run summary.
STATUS_COMPLETED = "SuccessfullyCompleted"
STATUS_FAILED = "FailErrorCode"
STATUS_NOT_RUN = "DidNotRun"

_FAILURE_STATUSES = ("changed", "missing")
_REPORT_CSV = CsvFormat(order_by=("bitstream_id",), is_unique=True)
_SUMMARY_CSV = CsvFormat(order_by=("step_no",))


def verify_checksums(bitstream: DataFrame, checksums: DataFrame) -> DataFrame:
    """Assign each bitstream a `status` of 'ok', 'changed' or 'missing'.

    `checksums` holds the `actual_checksum` of each `store_path`. A file without a recorded checksum
    cannot be verified and is reported as changed.
    """
    expected = col("checksum")
    actual = col("actual_checksum")
    status = (
        when(actual.isNull(), "missing")
        .when(translate(expected, "ABCDEF", "abcdef") == actual, "ok")
        .otherwise("changed")
    )
    return skew_join(bitstream, checksums, "store_path", "left").select(
        "bitstream_id",
        "deleted",
        "store_path",
        expected.alias("expected_checksum"),
        actual,
        status.alias("status"),
    )


def run_audit(
    bitstream: DataFrame,
    get_checksums: Callable[[], DataFrame],
    output_dir: str,
    combined: bool = False,
) -> DataFrame:
    """Verify the store, write reports and a run summary to `output_dir`, and return the results.

    Reports are written only after all files are verified. Each is written even if it is empty or
    another report failed. The summary distinguishes "no findings" from "did not run". It is always
    written, after which the first error, if any, is re-raised.
    """
    reports = {status: [status] for status in _FAILURE_STATUSES}
    if combined:
        reports["combined"] = list(_FAILURE_STATUSES)
    step_results = dict.fromkeys(["verify", *reports], (STATUS_NOT_RUN, None))
    errors: list[Exception] = []

    def run_step(
        step: str, step_fn: Callable[[], DataFrame | None]
    ) -> DataFrame | None:
        try:
            result = step_fn()
        except Exception as error:
            logger.error("Step %s of the fixity audit failed: %s", step, error)
            errors.append(error)
            step_results[step] = (STATUS_FAILED, type(error).__name__)
            return None
        step_results[step] = (STATUS_COMPLETED, None)
        return result

    fixity_results = run_step(
        "verify", lambda: materialize(verify_checksums(bitstream, get_checksums()))
    )
    if fixity_results is not None:
        for name, statuses in reports.items():
            findings = fixity_results.where(col("status").isin(statuses))
            run_step(
                name, partial(write_csv, findings, f"{output_dir}/{name}", _REPORT_CSV)
            )

    rows = [
        (step_no, step, *step_results[step])
        for step_no, step in enumerate(step_results, start=1)
    ]
    schema = "step_no int, step string, result string, error string"
    write_csv(
        literal_rows(bitstream.sparkSession, schema, rows),
        f"{output_dir}/summary",
        _SUMMARY_CSV,
    )
    if errors:
        raise errors[0]
    return fixity_results


def get_damaged_files(fixity_results: DataFrame) -> DataFrame:
    """Return `bitstream_id, fixity_status` for changed and missing files."""
    findings = fixity_results.where(col("status").isin(*_FAILURE_STATUSES))
    return findings.select("bitstream_id", col("status").alias("fixity_status"))


def build_repair_plan(
    bitstream: DataFrame, checksums: DataFrame, checksum_length: int
) -> DataFrame:
    """Assign a `remedy` to each damaged, non-deleted file by looking up its recorded checksum.

    If the store has intact `copies`, the remedy is 'copy' and `source_path` is their minimum path.
    Otherwise it is 'backup' if the recorded checksum is exactly `checksum_length` hex digits, and
    'no_checksum' if not.
    """
    checksums = materialize(checksums)
    fixity_results = verify_checksums(
        bitstream.where(~col("deleted").eqNullSafe(True)), checksums
    )
    expected = translate("expected_checksum", "ABCDEF", "abcdef")
    damaged_files = materialize(
        fixity_results.where(col("status") != "ok").withColumn("wanted", expected)
    )
    intact_copies = checksums.groupBy(col("actual_checksum").alias("wanted")).agg(
        count("*").alias("copies"), F.min("store_path").alias("source_path")
    )
    remedy = (
        when(col("copies") > 0, "copy")
        .when(matches("wanted", rf"^[0-9a-f]{{{checksum_length}}}\z"), "backup")
        .otherwise("no_checksum")
    )
    return salted_join(
        damaged_files, intact_copies, "wanted", "bitstream_id", "left"
    ).select(
        "bitstream_id",
        "store_path",
        col("status").alias("fixity_status"),
        zeroifnull("copies").alias("copies"),
        "source_path",
        remedy.alias("remedy"),
    )


def write_repair_lists(plan: DataFrame, output_dir: str) -> None:
    """Write CSV lists of files to copy and files to restore from backup, even if empty."""
    for remedy, source_cols in (("copy", ["source_path"]), ("backup", [])):
        repairs = plan.where(col("remedy") == remedy).select(
            "bitstream_id", *source_cols, "store_path"
        )
        write_csv(repairs, f"{output_dir}/{remedy}", _REPORT_CSV)


def trace_damaged_files(
    damaged_files: DataFrame, events: DataFrame, catalog: Catalog
) -> DataFrame:
    """Trace each file from `get_damaged_files` to its item and submitter.

    Items are resolved from the logs first, falling back to the catalog's link tables for files
    that remain unresolved.
    """
    links = skew_join(
        catalog["bundle2bitstream"], damaged_files, "bitstream_id", "left_semi"
    )
    parents = catalog["item2bundle"].select(
        "bundle_id", col("item_id").alias("linked_item")
    )
    linked_items = lookup(links, "bundle_id", parents).select(
        "bitstream_id", "linked_item"
    )

    files = resolve_bundles(lookup_file_lineage(damaged_files, events))
    traces = trace_to_items(files, bundle_clues(events), catalog["item2bundle"])
    incidents = lookup(traces, "bitstream_id", damaged_files, linked_items)
    incidents = incidents.withColumn("item_id", coalesce("item_id", "linked_item"))
    submitters = catalog["item"].select(
        "item_id", col("submitter_id").alias("eperson_id")
    )
    incidents = lookup(
        incidents, "item_id", get_handles(catalog, ResourceType.ITEM), submitters
    )
    return skew_join(incidents, catalog["eperson"], "eperson_id", "left").select(
        "bitstream_id",
        "fixity_status",
        col("status").alias("trace_status"),
        "bundle_id",
        "item_id",
        address("handle").alias("url"),
        col("email").alias("submitter_email"),
    )
