"""Incrementally compute disk alerts and database load from a stream of host checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from stackwarden.functions.times import hour_start
from stackwarden.hosts.checks import filter_by_tool
from stackwarden.hosts.connections import SocketFilter, get_connection_readings
from stackwarden.hosts.disks import Thresholds, parse_disk_usage
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.ordered import nearest_values
from stackwarden.operators.reach import AffectedKeys
from stackwarden.sinks.store import Table, Update
from stackwarden.streaming.runner import TableStream
from stackwarden.workspace import materialize

_READING_SCHEMA = (
    "check_id bigint, host string, ts timestamp_ntz, line_no int, mount string, pct int"
)
_DISK_KEY = ["host", "mount"]
_READING_ORDER = ["ts", "check_id", "line_no"]

DISK_READINGS = Table("disk_readings", _READING_SCHEMA, time_column="ts")
TRANSITIONS = Table(
    "transitions", f"{_READING_SCHEMA}, transition string", key=_DISK_KEY
)
HOST_HOURS = Table(
    "host_hours",
    "hour_start timestamp_ntz, host string, ts timestamp_ntz, check_id bigint, total bigint",
    key=("hour_start", "host"),
    time_column="hour_start",
)
HOURLY_LOAD = Table(
    "hourly_load",
    "hour_start timestamp_ntz, hosts bigint, connections bigint, hosts_over_limit bigint",
    key=("hour_start",),
)


def disk_alert_changes(checks: DataFrame, thresholds: Thresholds) -> TableStream:
    """Track the readings at which a mount's alert is 'raised' or 'cleared'.

    A batch cannot affect a mount's transitions before its earliest new reading. Stored readings
    are replayed only from that point, and the stored transitions supply the earlier state.
    """
    is_over_threshold = col("pct") > thresholds.of_mount()
    transition = when(is_over_threshold, "raised").otherwise("cleared")

    def merge(txn: Update, batch: DataFrame) -> None:
        incoming = materialize(parse_disk_usage(batch).drop("device", "avail").dropna())
        affected_keys = AffectedKeys(incoming, *_DISK_KEY, since=col("ts"))
        prior_transitions = affected_keys.before(
            txn.read(TRANSITIONS, affected_keys), "ts"
        )
        stored = txn.read(DISK_READINGS, affected_keys)
        new_readings = txn.write(
            DISK_READINGS, incoming.join(stored, _READING_ORDER, "left_anti")
        )

        replay = union_by_name([prior_transitions, stored, new_readings]).withColumn(
            "high", is_over_threshold
        )
        with_previous = nearest_values(
            replay, _DISK_KEY, _READING_ORDER, "high", before="was_high"
        )
        changes = with_previous.where(col("high") != col("was_high").eqNullSafe(True))
        txn.write(TRANSITIONS, changes.withColumn("transition", transition))

    return TableStream(
        filter_by_tool(checks, "df"), merge, TRANSITIONS, [DISK_READINGS]
    )


def database_load(
    checks: DataFrame, socket_filter: SocketFilter, connection_limit: int
) -> TableStream:
    """Sum connections across hosts per clock hour, using each host's latest reading in that hour.

    The latest reading per host and hour is stored, and each batch recomputes the affected hours.
    """

    def get_latest_readings(readings: DataFrame) -> DataFrame:
        latest = F.max(struct("ts", "check_id", "total")).alias("last")
        return (
            readings.groupBy(*HOST_HOURS.key)
            .agg(latest)
            .select(*HOST_HOURS.key, "last.*")
        )

    def merge(txn: Update, batch: DataFrame) -> None:
        incoming = materialize(get_latest_readings(batch))
        stored = txn.read(
            HOST_HOURS, AffectedKeys(incoming, "hour_start", since=col("hour_start"))
        )
        host_hours = txn.write(
            HOST_HOURS, get_latest_readings(union_by_name([incoming, stored]))
        )
        hourly_load = host_hours.groupBy("hour_start").agg(
            count("*").alias("hosts"),
            F.sum("total").alias("connections"),
            count_if(col("total") > connection_limit).alias("hosts_over_limit"),
        )
        txn.write(HOURLY_LOAD, hourly_load)

    readings = get_connection_readings(checks, socket_filter)
    readings_with_hour = readings.withColumn("hour_start", hour_start(col("ts")))
    return TableStream(readings_with_hour, merge, HOURLY_LOAD, [HOST_HOURS])
