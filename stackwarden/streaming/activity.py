"""Incrementally compute user activity, login alerts and visits from an application log stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, window

from stackwarden.functions.text import regexp_extract_or_null
from stackwarden.functions.times import application_time, add_seconds, time_bucket
from stackwarden.logs.activity import LOGIN_KINDS, account_events, activity_events
from stackwarden.logs.ledger import append_new_rows
from stackwarden.logs.lines import LOG_ORDER
from stackwarden.operators.frames import union_by_name, with_computed
from stackwarden.operators.reach import AffectedKeys
from stackwarden.operators.timeline import sessionize_slots
from stackwarden.sinks.store import Table, Update
from stackwarden.streaming.runner import TableStream, run_stream

_LINE_SCHEMA = "host string, file_name string, line_no bigint, ts timestamp_ntz"
_PERIOD_SCHEMA = "account string, period_start timestamp_ntz, period_end timestamp_ntz, failures bigint"

FAILURES = Table(
    "failures", f"{_LINE_SCHEMA}, account string", cluster_by=("file_name",)
)
PERIODS = Table(
    "periods",
    _PERIOD_SCHEMA,
    key=("account", "period_start"),
    time_column="period_start",
)
ALERTS = Table("alerts", _PERIOD_SCHEMA, key=PERIODS.key)
LOGINS = Table(
    "logins", f"{_LINE_SCHEMA}, event string, account string", cluster_by=("file_name",)
)
LAST_LOGINS = Table(
    "last_logins",
    "account string, logins bigint, first_login timestamp_ntz, last_login timestamp_ntz, "
    "last_file_name string, last_host string, last_line_no bigint, last_event string",
    key=("account",),
)
SESSION_LINES = Table(
    "session_lines",
    f"{_LINE_SCHEMA}, session_id string, logged_in boolean",
    cluster_by=("file_name",),
)
VISITS = Table(
    "visits",
    "session_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, line_count bigint, "
    "logged_in boolean",
    key=("session_id", "first_ts"),
    time_column="last_ts",
)


def append_activity(
    lines: DataFrame, kinds: Sequence[str], output_dir: str, every: str | None = None
) -> DataFrame:
    """Append new activity events to `output_dir`/events exactly once and return the full table."""
    events = activity_events(lines, kinds)
    path = f"{output_dir}/events"
    run_stream(
        events.writeStream.format("parquet").option("path", path), output_dir, every
    )
    return lines.sparkSession.read.schema(events.schema).parquet(path)


def failed_login_alerts(lines: DataFrame, min_failures: int) -> TableStream:
    """Emit an alert for each account and window with at least `min_failures` failed logins.

    Windows are ten minutes long and slide every five, so each new failure increments the stored
    counts of two windows.
    """

    def merge(txn: Update, batch: DataFrame) -> None:
        new_failures = (
            append_new_rows(txn, FAILURES, batch)
            .select("account", window("ts", "10 minutes", "5 minutes"))
            .select("account", "window.start", "window.end", lit(1))
            .toDF("account", "period_start", "period_end", "failures")
        )
        stored = txn.read(
            PERIODS, AffectedKeys(new_failures, *PERIODS.key, since=col("period_start"))
        )
        periods = union_by_name([new_failures, stored]).groupBy(
            *PERIODS.key, "period_end"
        )
        counts = txn.write(PERIODS, periods.agg(F.sum("failures").alias("failures")))
        txn.write(ALERTS, counts.where(col("failures") >= min_failures))

    failures = account_events(lines, ["failed_login"]).drop("event")
    return TableStream(failures, merge, ALERTS, [FAILURES, PERIODS])


def last_logins(lines: DataFrame) -> TableStream:
    """Track each account's login count, first login time, and latest login time, host and kind."""
    latest_columns = {
        "last_login": "ts",
        **{f"last_{column}": column for column in (*LOG_ORDER, "event")},
    }

    def merge(txn: Update, batch: DataFrame) -> None:
        new_logins = append_new_rows(txn, LOGINS, batch).select(
            "account",
            lit(1).alias("logins"),
            col("ts").alias("first_login"),
            *(col(column).alias(alias) for alias, column in latest_columns.items()),
        )
        merged = (
            union_by_name(
                [new_logins, txn.read(LAST_LOGINS, AffectedKeys(new_logins, "account"))]
            )
            .groupBy("account")
            .agg(
                F.sum("logins").alias("logins"),
                F.min("first_login").alias("first_login"),
                F.max(struct(*latest_columns)).alias("latest"),
            )
        )
        txn.write(LAST_LOGINS, merged.select("*", "latest.*"))

    def drop_tiebreakers(df: DataFrame) -> DataFrame:
        return df.drop("last_file_name", "last_line_no")

    return TableStream(
        account_events(lines, LOGIN_KINDS),
        merge,
        LAST_LOGINS,
        [LOGINS],
        drop_tiebreakers,
    )


def visits(lines: DataFrame, gap_seconds: int) -> TableStream:
    """Split each session's lines into visits at inactivity gaps longer than `gap_seconds`.

    New lines are sessionized with the stored visits they could affect rather than with historical
    lines, so a late line merges two visits by reading only two rows. A visit whose start time is
    superseded stays in the table as a tombstone with zero lines and is filtered out on read.
    """
    parsed = with_computed(
        lines,
        ts=application_time("line"),
        session_id=regexp_extract_or_null("line", ":session_id=([^:]+):"),
        logged_in=col("line").contains(":login:"),
    )
    aggregations = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("line_count").alias("line_count"),
        bool_or("logged_in").alias("logged_in"),
    ]

    def merge(txn: Update, batch: DataFrame) -> None:
        new_lines = append_new_rows(txn, SESSION_LINES, batch).withColumns(
            {"first_ts": col("ts"), "last_ts": col("ts"), "line_count": lit(1)}
        )
        affected_keys = AffectedKeys(
            new_lines, "session_id", since=add_seconds(col("ts"), -gap_seconds)
        )
        stored = txn.read(VISITS, affected_keys)
        slot = time_bucket(col("first_ts"), gap_seconds)
        slots = (
            union_by_name([new_lines, stored])
            .groupBy("session_id", slot.alias("slot"))
            .agg(*aggregations)
        )
        tombstones = stored.withColumns(
            {"session_start": col("first_ts"), "line_count": lit(0)}
        )
        sessionized = union_by_name(
            [sessionize_slots(slots, "session_id", gap_seconds), tombstones]
        )
        txn.write(
            VISITS,
            sessionized.groupBy("session_id", "session_start").agg(*aggregations),
        )

    def drop_tombstones(df: DataFrame) -> DataFrame:
        return df.where(col("line_count") > 0)

    return TableStream(
        parsed.drop("line").dropna(), merge, VISITS, [SESSION_LINES], drop_tombstones
    )
