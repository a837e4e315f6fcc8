"""Monitor the application's database connections using raw `netstat` output."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    get,
    greatest,
    grouping,
    ifnull,
    inline,
    least,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
)

from stackwarden.functions.text import matches, split_fields
from stackwarden.functions.times import (
    SECONDS_PER_DAY,
    add_seconds,
    timestamp_ntz_literal,
)
from stackwarden.hosts.checks import CHECK_COLUMNS, format_check_time, filter_by_tool
from stackwarden.logs.lines import LINE_KEY
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.joins import skew_join
from stackwarden.operators.ordered import nearest_values, running_total
from stackwarden.sinks.store import Table
from stackwarden.sinks.text import NOTICE_COLUMNS
from stackwarden.workspace import materialize

BASELINES = Table("baselines", "host string, baseline double, spread double")

# Zero-based index of each field in a netstat socket line.
_FIELD_POSITIONS = {"state": 5, "process": 8}

_MIN_TRAINING_READINGS = 5


@dataclass(frozen=True)
class SocketFilter:
    """Filter for sockets that belong to `program` and involve the database at `address`."""

    program: str
    address: str

    def include(self, line: Column) -> Column:
        """Return whether a line contains the program and the exact address, not a longer one."""
        address = re.escape(self.address)
        # Placing the lookbehind after the address is three times as fast as placing it first.
        address_pattern = rf"{address}(?<![0-9.]{address})(?![0-9.])"
        return line.contains(self.program) & matches(line, address_pattern)

    def lines(self) -> Column:
        """Return a check's matching lines as an array, which is empty if there is no output."""
        return F.filter(split(ifnull("stdout_text", lit("")), "\n"), self.include)


def parse_app_connections(checks: DataFrame, socket_filter: SocketFilter) -> DataFrame:
    """Return one row per connection and check, with its `line_no`, `state` and `process`."""
    return (
        filter_by_tool(checks, "netstat")
        .select(
            *CHECK_COLUMNS,
            posexplode(split("stdout_text", "\n")).alias("place", "line"),
        )
        .where(socket_filter.include(col("line")))
        .select(
            *CHECK_COLUMNS,
            (col("place") + 1).alias("line_no"),
            *_connection_columns(split_fields("line")),
        )
        .distinct()
    )


def count_connections(checks: DataFrame, socket_filter: SocketFilter) -> DataFrame:
    """Count each check's connections in total, by state and by process. Zero totals are kept."""
    fields = transform(socket_filter.lines(), split_fields)
    sockets = transform(
        fields, lambda line_fields: struct(*_connection_columns(line_fields))
    )
    parsed_checks = (
        filter_by_tool(checks, "netstat")
        .select(*CHECK_COLUMNS, sockets.alias("sockets"))
        .distinct()
    )
    dimension = coalesce(
        *(when(grouping(f) == 0, f) for f in _FIELD_POSITIONS), lit("total")
    )
    return (
        parsed_checks.select(
            *CHECK_COLUMNS, posexplode_outer("sockets").alias("place", "socket")
        )
        .select(*CHECK_COLUMNS, "place", "socket.*")
        .groupingSets(
            [CHECK_COLUMNS, *((*CHECK_COLUMNS, field) for field in _FIELD_POSITIONS)],
            *CHECK_COLUMNS,
            *_FIELD_POSITIONS,
        )
        .agg(dimension.alias("dimension"), F.count("place").alias("connections"))
        .where((col("dimension") == "total") | (col("connections") > 0))
        .select(
            *CHECK_COLUMNS,
            "dimension",
            coalesce(*_FIELD_POSITIONS).alias("label"),
            "connections",
        )
    )


def connection_alerts(
    counts: DataFrame, limit: int, expected: int, other_services: Sequence[int]
) -> DataFrame:
    """Return actual and expected totals per check, flagging those above `limit` as warnings.

    `counts` is the output of `count_connections`. `other_services` lists the connection counts
    that the database server expects from other clients.
    """
    return counts.where(col("dimension") == "total").select(
        *CHECK_COLUMNS,
        col("connections").alias("total"),
        lit(expected).alias("expected"),
        lit(expected + sum(other_services)).alias("expected_server"),
        (col("connections") > limit).alias("warning"),
    )


def find_overloads(
    checks: DataFrame, socket_filter: SocketFilter, limit: int
) -> DataFrame:
    """Find the checks that `connection_alerts` would flag, without computing the breakdowns."""
    overloaded = filter_by_tool(checks, "netstat").where(
        size(socket_filter.lines()) > limit
    )
    return overloaded.select(*CHECK_COLUMNS).distinct()


def connection_subject() -> Column:
    """Build the subject line for a `connection_alerts` row, with a warning prefix if flagged."""
    prefix = when(col("warning"), "WARNING: ").otherwise("")
    return format_string("%sDatabase network connections for %s", prefix, "host")


def build_connection_notices(
    alerts: DataFrame, counts: DataFrame, limit: int
) -> DataFrame:
    """Build each check's notice entries: total, any warning, and counts by state and process."""
    counts = counts.join(alerts.select("check_id", "warning"), "check_id")

    def build_entries(df: DataFrame, position: Column, text: Column) -> DataFrame:
        return df.select("check_id", connection_subject(), position, text).toDF(
            *NOTICE_COLUMNS
        )

    template = "total at %s: %s (%s expected here, %s on the server)"
    total_text = format_string(
        template, format_check_time(), "total", "expected", "expected_server"
    )
    breakdown_text = format_string(
        "%s %s: %s", "dimension", ifnull("label", lit("?")), "connections"
    )
    dimension = col("dimension")
    section = when(dimension == "state", 2).otherwise(3)
    return union_by_name(
        [
            build_entries(alerts, lit(0), total_text),
            build_entries(
                alerts.where("warning"), lit(1), lit(f"WARNING: more than {limit}")
            ),
            build_entries(counts.where(dimension != "total"), section, breakdown_text),
        ]
    )


def get_connection_readings(
    checks: DataFrame, socket_filter: SocketFilter
) -> DataFrame:
    """Return the connection `total` for each successful netstat check, without deduplicating."""
    successful_checks = filter_by_tool(checks, "netstat").where(col("exit_code") == 0)
    return successful_checks.select(
        *CHECK_COLUMNS, size(socket_filter.lines()).cast("bigint").alias("total")
    )


def compute_connection_headroom(
    readings: DataFrame,
    max_connections: int,
    risk_threshold: int,
    other_services: Sequence[int],
) -> DataFrame:
    """Add the database server's headroom below `max_connections` as of each reading.

    Each host's total is carried forward until its next reading, for at most one day.
    `server_total` sums these totals and `other_services`. `server_level` is 'at_risk' at or above
    `risk_threshold` and 'over' above `max_connections`; `host_level` ignores the other hosts.
    To avoid a self-join, each total is added to one running sum and subtracted when it is
    superseded or expires.
    """
    readings = materialize(readings.distinct())
    intervals = nearest_values(
        readings, ["host"], ["ts", "check_id"], "ts", after="next_ts"
    )
    expiry = add_seconds(col("ts"), SECONDS_PER_DAY)
    # Order events with the same timestamp: updates, then reads, then expirations.
    update_phase, read_phase, expiry_phase = map(lit, range(3))
    end_phase = when(col("next_ts") <= expiry, update_phase).otherwise(expiry_phase)

    def build_event(ts: Column, phase: Column, sign: int) -> Column:
        return struct(ts.alias("moment"), phase.alias("phase"), lit(sign).alias("sign"))

    events = array(
        build_event(col("ts"), update_phase, 1),
        build_event(col("ts"), read_phase, 0),
        build_event(least("next_ts", expiry), end_phase, -1),
    )
    timeline = intervals.select(*readings.columns, inline(events))
    order_by = ["moment", "phase", "check_id", "sign"]
    running_totals = running_total(
        timeline, [], order_by, col("sign") * col("total"), "held"
    )

    def classify_load(load: Column) -> Column:
        return (
            when(load > max_connections, "over")
            .when(load >= risk_threshold, "at_risk")
            .otherwise("ok")
        )

    server_total = col("held") + sum(other_services)
    return running_totals.where(col("phase") == read_phase).select(
        *readings.columns,
        server_total.alias("server_total"),
        (max_connections - server_total).alias("headroom"),
        classify_load(server_total).alias("server_level"),
        classify_load(col("total") + sum(other_services)).alias("host_level"),
    )


def estimate_connection_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the max of `total` per host and overall (null `host`)."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = percentile_approx("total", list(quantiles.values()), 10_000)
    return (
        readings.distinct()
        .rollup("host")
        .agg(
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("total").alias("max_total"),
        )
    )


def fit_baselines(readings: DataFrame, until: datetime) -> DataFrame:
    """Compute each host's median total and median absolute deviation (minimum 1) before `until`.

    Both are exact. They use a histogram whose size is bounded by the netstat output's line count.
    """
    training = readings.where(col("ts") < timestamp_ntz_literal(until)).distinct()
    histogram = training.groupBy("host", "total").count()
    total, count = col("total"), col("count")
    medians = (
        histogram.groupBy("host")
        .agg(
            percentile(total, 0.5, count).alias("baseline"),
            F.sum(count).alias("readings"),
        )
        .where(col("readings") >= _MIN_TRAINING_READINGS)
    )
    median_abs_deviation = percentile(F.abs(total - col("baseline")), 0.5, count)
    by_host = histogram.join(medians, "host").groupBy("host", "baseline")
    return by_host.agg(greatest(median_abs_deviation, lit(1.0)).alias("spread"))


def detect_baseline_anomalies(
    readings: DataFrame, baselines: DataFrame, since: datetime, max_score: float
) -> DataFrame:
    """Return readings at or after `since` that are over `max_score` spreads from their baseline."""
    score = (col("total") - col("baseline")) / col("spread")
    return (
        skew_join(
            readings.where(col("ts") >= timestamp_ntz_literal(since)), baselines, "host"
        )
        .withColumn("score", score)
        .where(F.abs("score") > max_score)
        .distinct()
    )


def compare_connections_around_restarts(
    restarts: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare a host's last total before each container restart with its first at or after it."""
    timeline = union_by_name(
        [restarts.withColumnRenamed("restart_ts", "ts"), readings.distinct()]
    )
    # Restarts have a null check_id, so they sort before readings with the same timestamp.
    order_by = ["ts", "check_id", "file_name", "line_no"]
    adjacent_totals = nearest_values(
        timeline,
        ["host"],
        order_by,
        "total",
        before="total_before",
        after="total_after",
    )
    return adjacent_totals.where(col("check_id").isNull()).select(
        *LINE_KEY,
        col("ts").alias("restart_ts"),
        "total_before",
        "total_after",
        (col("total_before") - col("total_after")).alias("released"),
    )


def _connection_columns(fields: Column) -> list[Column]:
    return [get(fields, index).alias(name) for name, index in _FIELD_POSITIONS.items()]
