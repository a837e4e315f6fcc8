"""Monitor disk usage using raw `df` output."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    format_string,
    get,
    greatest,
    lit,
    posexplode,
    regr_slope,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from stackwarden.functions.logic import decode
from stackwarden.functions.text import matches, split_fields
from stackwarden.functions.times import SECONDS_PER_DAY, epoch_seconds
from stackwarden.hosts.checks import CHECK_COLUMNS, format_check_time, filter_by_tool
from stackwarden.operators.frames import with_computed
from stackwarden.sinks.text import NOTICE_COLUMNS

# Slope thresholds in percent per day: numerical noise tolerance and minimum growth to extrapolate.
_ZERO_SLOPE = 1e-9
_MIN_GROWTH = 0.01


@dataclass(frozen=True)
class Thresholds:
    """Per-mount usage percentages above which an alert is raised."""

    by_mount: Mapping[str, int]
    default: int

    @classmethod
    def parse(cls, text: str, default: int) -> "Thresholds":
        """Parse 'mount percent' lines, skipping blank lines and '#' comments."""
        by_mount: dict[str, int] = {}
        for line in text.splitlines():
            match line.split():
                case []:
                    continue
                case [first, *_] if first.startswith("#"):
                    continue
                case [mount, *_] if mount in by_mount:
                    raise ValueError(f"Mount {mount} has more than one threshold")
                case [mount, percent, *_] if percent.isdecimal():
                    by_mount[mount] = int(percent)
                case _:
                    raise ValueError(
                        f"Expected a mount and a whole percent, got {line!r}"
                    )
        return cls(by_mount, default)

    def of_mount(self) -> Column:
        """Look up the threshold for each row's `mount`."""
        return decode("mount", self.by_mount, self.default)


def parse_disk_usage(checks: DataFrame) -> DataFrame:
    """Parse `df` output into one row per mount and check: `line_no, device, avail, pct, mount`.

    A record has six fields, or five if it wraps after a long device name on the previous line.
    Each line is zipped with the previous one within the array, which avoids a window function.
    """
    lines = transform(split(replace("stdout_text", lit("%")), "\n"), split_fields)
    # Skip the header, so pairing starts at the second line.
    data_lines = F.slice("lines", 2, size("lines"))
    pairs = arrays_zip(data_lines.alias("own"), col("lines").alias("above"))
    fields = col("pair.own")
    prev_fields = col("pair.above")
    is_wrapped = (size(fields) == 5) & (size(prev_fields) == 1)
    device = get(when(is_wrapped, prev_fields).otherwise(fields), 0)
    avail, pct, mount = (try_element_at(fields, lit(index)) for index in (-3, -2, -1))
    return (
        with_computed(filter_by_tool(checks, "df"), lines=lines)
        .select(*CHECK_COLUMNS, posexplode(pairs).alias("place", "pair"))
        .where((size(fields) == 6) | is_wrapped)
        .select(
            *CHECK_COLUMNS,
            (col("place") + 2).alias("line_no"),
            device.alias("device"),
            avail.alias("avail"),
            when(matches(pct, r"^[0-9]{1,9}\z"), pct.try_cast("int")).alias("pct"),
            mount.alias("mount"),
        )
        .distinct()
    )


def build_disk_alerts(usage: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return `parse_disk_usage` rows strictly above their threshold, with an alert message."""
    message = format_string(
        "WARNING: %s is %s%% full (%s available)", "mount", "pct", "avail"
    )
    return (
        usage.withColumn("threshold", thresholds.of_mount())
        .where(col("pct") > col("threshold"))
        .select(
            *CHECK_COLUMNS,
            "line_no",
            "mount",
            "pct",
            "threshold",
            message.alias("message"),
        )
    )


def alert_subject() -> Column:
    """Build the subject line for a check's disk alerts."""
    return format_string(
        "WARNING: Disk too full on %s at %s", "host", format_check_time()
    )


def build_alert_notices(alerts: DataFrame) -> DataFrame:
    """Build notice entries from `build_disk_alerts` output, with one notice per check."""
    return alerts.select("check_id", alert_subject(), "line_no", "message").toDF(
        *NOTICE_COLUMNS
    )


def forecast_disk_full(usage: DataFrame) -> DataFrame:
    """Forecast days until full by linear regression, for mounts with 3+ distinct timestamps."""
    seconds = epoch_seconds(col("ts")).cast("double")
    trends = (
        usage.where(col("pct").isNotNull())
        .groupBy("host", "mount")
        .agg(
            count("*").alias("readings"),
            count_distinct("ts").alias("times"),
            F.max("ts").alias("last_ts"),
            (regr_slope("pct", seconds) * SECONDS_PER_DAY).alias("slope"),
            avg("pct").alias("mean_pct"),
            # Use decimals, since averaging many large doubles would lose precision.
            (epoch_seconds(F.max("ts")) - avg(epoch_seconds(col("ts")))).alias(
                "past_mean"
            ),
        )
        .where(col("times") >= 3)
    )
    slope = when(F.abs("slope") > _ZERO_SLOPE, col("slope")).otherwise(0.0)
    fitted_pct = col("mean_pct") + slope * col("past_mean") / SECONDS_PER_DAY
    days_to_full = when(
        slope > _MIN_GROWTH, greatest((100 - fitted_pct) / slope, lit(0.0))
    )
    return trends.select(
        "host",
        "mount",
        "readings",
        "last_ts",
        slope.alias("pct_per_day"),
        fitted_pct.alias("fitted_pct"),
        days_to_full.alias("days_to_full"),
    )
