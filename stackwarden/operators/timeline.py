"""Sessionization and time-range joins with window sizes bounded by time span, not row count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from stackwarden.functions.times import seconds_between, time_bucket
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.joins import skew_join

_BLOCK_SECONDS = 6 * 3600


def sessionize_slots(buckets: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add `session_start`, shared by consecutive time buckets at most `gap_seconds` apart.

    `buckets` has one row per key and `time_bucket(first_ts, gap_seconds)`, with `first_ts` and
    `last_ts`. Rows that start in the same bucket always belong to the same session, so callers
    pre-aggregate them map-side, and even a hot key has only one row per bucket in this window.
    """
    time_window = Window.partitionBy(key).orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = seconds_between(previous_end, col("first_ts")) <= gap_seconds
    with_starts = buckets.withColumn(
        "session_start", when(continues_session, None).otherwise(col("first_ts"))
    )
    return with_starts.withColumn(
        "session_start", F.max("session_start").over(time_window)
    )


def aggregate_events_in_window(
    df: DataFrame, events: DataFrame, key: str, *, before: int = 0, after: int = 0
) -> DataFrame:
    """For each row, aggregate its key's events from `before` seconds earlier to `after` later.

    Both inputs have `ts` in whole seconds, and both bounds are inclusive. Adds `nearby_count`,
    `nearby_first` and `nearby_last`. To avoid a pairwise join, both inputs are aggregated to one
    row per key and second, and a range window runs over blocks of a few hours that overlap by the
    length of the range.
    """
    timeline = union_by_name(
        [
            df.select(key, "ts", lit(False).alias("is_event")),
            events.select(key, "ts", lit(True).alias("is_event")),
        ]
    )
    counts_per_second = timeline.groupBy(key, "ts").agg(
        count_if("is_event").alias("events"), bool_or(~col("is_event")).alias("asked")
    )
    second = col("second")
    overlapping_blocks = sequence(
        floor((second - after) / _BLOCK_SECONDS),
        floor((second + before) / _BLOCK_SECONDS),
    )
    range_window = (
        Window.partitionBy(key, "block").orderBy(second).rangeBetween(-before, after)
    )
    event_ts = when(col("events") > 0, col("ts"))
    window_aggs = {
        "nearby_count": F.sum("events").over(range_window),
        "nearby_first": F.min(event_ts).over(range_window),
        "nearby_last": F.max(event_ts).over(range_window),
    }
    summary = (
        counts_per_second.withColumn("second", time_bucket(col("ts"), 1))
        .withColumn("block", explode(overlapping_blocks))
        .withColumns(window_aggs)
        .where(col("asked") & (col("block") == floor(second / _BLOCK_SECONDS)))
    )
    return skew_join(df, summary.select(key, "ts", *window_aggs), [key, "ts"], "left")
