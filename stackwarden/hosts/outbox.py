"""Shared outbox that stores host check notices for a mailer to send."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stackwarden.functions.logic import decode
from stackwarden.hosts.checks import CHECK_COLUMNS
from stackwarden.hosts.connections import build_connection_notices, connection_subject
from stackwarden.hosts.disks import build_alert_notices, alert_subject
from stackwarden.hosts.probes import build_failure_notices, failure_subject
from stackwarden.operators.frames import union_by_name
from stackwarden.sinks.store import Store, Table

NOTICES = Table(
    "notices",
    "kind string, source_id bigint, host string, ts timestamp_ntz, subject string, "
    "findings bigint, recipients string",
)
# One row per body line, ordered by position and text, so no notice has to fit in a single value.
BODIES = Table("bodies", "kind string, source_id bigint, position int, text string")


class NoticeDrafts(NamedTuple):
    """Headers (`heads`) and body lines (`entries`) for one kind of notice."""

    heads: DataFrame
    entries: DataFrame


def build_disk_drafts(alerts: DataFrame) -> NoticeDrafts:
    """Build a draft notice for each check in the output of `build_disk_alerts`."""
    alert_counts = alerts.groupBy(*CHECK_COLUMNS).count()
    return NoticeDrafts(
        alert_counts.select(*CHECK_COLUMNS, alert_subject(), "count"),
        build_alert_notices(alerts),
    )


def build_connection_drafts(
    alerts: DataFrame, counts: DataFrame, limit: int
) -> NoticeDrafts:
    """Build a draft notice for each `connection_alerts` row. A warning counts as one finding."""
    headers = alerts.select(
        *CHECK_COLUMNS, connection_subject(), col("warning").cast("bigint")
    )
    return NoticeDrafts(headers, build_connection_notices(alerts, counts, limit))


def build_url_drafts(failures: DataFrame, runs: DataFrame) -> NoticeDrafts:
    """Build a draft notice for each run from `get_probe_runs` with rows in `get_url_failures`."""
    failed_runs = runs.join(failures.groupBy("run_id").count(), "run_id")
    headers = failed_runs.select("run_id", "host", "ts", failure_subject(), "count")
    return NoticeDrafts(headers, build_failure_notices(failures, runs))


def publish_to_outbox(
    drafts: Mapping[str, NoticeDrafts], recipients: Mapping[str, str], outbox_dir: str
) -> DataFrame:
    """Write all notices and their bodies to `outbox_dir`, and return the notices."""
    if recipients.keys() != drafts.keys():
        raise ValueError(
            f"Expected recipients for {list(drafts)}, got {list(recipients)}"
        )
    columns = ("source_id", "host", "ts", "subject", "findings")
    headers = union_by_name(
        d.heads.toDF(*columns).withColumn("kind", lit(k)) for k, d in drafts.items()
    )
    entries = union_by_name(
        d.entries.withColumn("kind", lit(k)) for k, d in drafts.items()
    )
    with Store(headers.sparkSession, outbox_dir, [NOTICES, BODIES]).update(
        replace=True
    ) as update:
        update.write(BODIES, entries.withColumnRenamed("notice_id", "source_id"))
        return update.write(
            NOTICES, headers.withColumn("recipients", decode("kind", recipients, ""))
        )
