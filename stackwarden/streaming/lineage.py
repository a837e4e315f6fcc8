"""Incrementally track file removals and lineage from an application log stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stackwarden.catalog.handles import attach_handles
from stackwarden.catalog.model import Catalog
from stackwarden.functions.times import add_seconds
from stackwarden.logs.ledger import append_new_rows
from stackwarden.logs.lifecycle import lifecycle_events
from stackwarden.logs.lines import LINE_KEY
from stackwarden.logs.tracing import (
    bundle_clues,
    file_clues,
    resolve_bundles,
    trace_to_items,
)
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.reach import AffectedKeys, broadcast_if_small
from stackwarden.operators.timeline import aggregate_events_in_window
from stackwarden.sinks.store import Table, Update
from stackwarden.streaming.runner import TableStream
from stackwarden.workspace import materialize

_EVENT_SCHEMA = "host string, file_name string, line_no bigint, bitstream_id bigint, bundle_id bigint"
_LOG_ORDER_SCHEMA = "file_name string, host string, line_no bigint"

DISPOSALS = Table(
    "disposals",
    f"{_EVENT_SCHEMA}, ts timestamp_ntz, action string",
    cluster_by=("file_name",),
    time_column="ts",
)
REMOVALS = Table(
    "removals",
    f"{_EVENT_SCHEMA}, removed_ts timestamp_ntz, deleted_ts timestamp_ntz",
    key=LINE_KEY,
)
FILE_LINEAGE = Table(
    "file_clues",
    f"bitstream_id bigint, removal struct<{_LOG_ORDER_SCHEMA}, bundle_id bigint>, "
    f"link struct<{_LOG_ORDER_SCHEMA}, bundle_id bigint>, updated boolean, logo boolean",
    key=("bitstream_id",),
)
BUNDLE_LINEAGE = Table(
    "bundle_clues",
    f"bundle_id bigint, placement struct<{_LOG_ORDER_SCHEMA}, item_id bigint>",
    key=("bundle_id",),
)
TRACES = Table(
    "traces",
    "bitstream_id bigint, status string, bundle_id bigint, item_id bigint, item_source string, "
    "url string",
    key=("bitstream_id",),
)


def removals_with_deletions(lines: DataFrame, within_seconds: int) -> TableStream:
    """Match each file removal to its first deletion in the next `within_seconds`, or null.

    A removal is emitted immediately and updated when its deletion arrives. A stream-stream outer
    join would delay it until the watermark passed and would drop late data.
    """
    is_removal = col("action") == "remove_bitstream"
    disposals = (
        lifecycle_events(lines)
        .where(
            col("ts").isNotNull() & (is_removal | (col("action") == "delete_bitstream"))
        )
        .drop("item_id", "line")
    )

    def merge(txn: Update, batch: DataFrame) -> None:
        new_events = append_new_rows(txn, DISPOSALS, batch)
        affected_keys = AffectedKeys(
            new_events, "bitstream_id", since=add_seconds(col("ts"), -within_seconds)
        )
        events = union_by_name([new_events, txn.read(DISPOSALS, affected_keys)])
        removals = events.where(is_removal)
        deletions = events.where(~is_removal)
        pairs = aggregate_events_in_window(
            removals, deletions, "bitstream_id", after=within_seconds
        )
        column_renames = {"ts": "removed_ts", "nearby_first": "deleted_ts"}
        txn.write(REMOVALS, pairs.withColumnsRenamed(column_renames))

    return TableStream(disposals, merge, REMOVALS, [DISPOSALS])


def traces(lines: DataFrame, catalog: Catalog) -> TableStream:
    """Trace each logged file to its item, recomputing whenever its file or bundle lineage changes.

    Each batch scans the lineage tables and the catalog's links and handles, but shuffles only the
    affected rows.
    """

    def merge(txn: Update, batch: DataFrame) -> None:
        events = materialize(batch)
        files = _upsert_lineage(txn, FILE_LINEAGE, file_clues(events))
        bundles = _upsert_lineage(txn, BUNDLE_LINEAGE, bundle_clues(events))

        dependent_files = _files_in_bundles(bundles, txn).join(
            files, "bitstream_id", "left_anti"
        )
        affected_files = union_by_name([resolve_bundles(files), dependent_files])
        affected_files = materialize(
            affected_files.select("bitstream_id", "status", "bundle_id")
        )

        bundle_keys = AffectedKeys(affected_files, "bundle_id")
        unchanged_bundles = txn.read(BUNDLE_LINEAGE, bundle_keys).join(
            bundles, "bundle_id", "left_anti"
        )
        links = bundle_keys.within(catalog["item2bundle"])
        traced = materialize(
            trace_to_items(
                affected_files, union_by_name([bundles, unchanged_bundles]), links
            )
        )
        item_ids = broadcast_if_small(traced.select("item_id").distinct())
        txn.write(TRACES, attach_handles(traced, catalog.about(item_ids)))

    events = lifecycle_events(lines).drop("ts", "line")
    return TableStream(events, merge, TRACES, [FILE_LINEAGE, BUNDLE_LINEAGE])


def _files_in_bundles(bundles: DataFrame, txn: Update) -> DataFrame:
    """Return the stored files that currently resolve to `bundles`.

    Candidates are found by scanning all row versions, then checked against their latest version.
    """
    bundle_keys = AffectedKeys(bundles, "bundle_id")
    candidates = materialize(
        bundle_keys.within(resolve_bundles(txn.all_versions(FILE_LINEAGE)))
    )
    return bundle_keys.within(
        resolve_bundles(
            txn.read(FILE_LINEAGE, AffectedKeys(candidates, "bitstream_id"))
        )
    )


def _upsert_lineage(txn: Update, table: Table, incoming: DataFrame) -> DataFrame:
    """Upsert each column's maximum per key, so that the result is independent of arrival order."""
    combined = union_by_name(
        [incoming, txn.read(table, AffectedKeys(incoming, *table.key))]
    )
    aggregations = (
        F.max(column).alias(column) for column in incoming.drop(*table.key).columns
    )
    return txn.write(table, combined.groupBy(*table.key).agg(*aggregations))
