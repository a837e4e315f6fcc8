"""Correlate outages with other events on the probing host."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, when

from stackwarden.operators.frames import union_by_name
from stackwarden.operators.ordered import running_total
from stackwarden.workspace import materialize

# Sort order for equal timestamps, which makes both window boundaries inclusive.
_OPENS, _HAPPENS, _CLOSES = -1, 0, 1


def count_in_windows(windows: DataFrame, events: Mapping[str, DataFrame]) -> DataFrame:
    """Count the `(host, ts)` events in each window, adding one column per key of `events`.

    Windows have `host, window_start, window_end`. They must be distinct but may overlap. To avoid
    a range join, each count is the difference between the running totals at the two boundaries.
    """
    event_counts = materialize(
        union_by_name(
            df.select("host", "ts", lit(kind).alias("kind"))
            for kind, df in events.items()
        )
        .groupBy("host", "kind", "ts")
        .agg(count("*").alias("events"), lit(_HAPPENS).alias("edge"))
    )
    boundaries = (
        windows.select(
            "host",
            explode(lit(list(events))).alias("kind"),
            col(boundary_column).alias("ts"),
            lit(edge).alias("edge"),
            struct("*").alias("window"),
        )
        for boundary_column, edge in (("window_start", _OPENS), ("window_end", _CLOSES))
    )
    timeline = running_total(
        union_by_name([event_counts, *boundaries]),
        ["host", "kind"],
        ["ts", "edge", "window"],
        col("events"),
        "seen",
    )
    signed_total = col("edge") * col("seen")
    return (
        timeline.where(col("edge") != _HAPPENS)
        .groupBy("window")
        .agg(
            *(
                F.sum(when(col("kind") == kind, signed_total)).alias(kind)
                for kind in events
            )
        )
        .select("window.*", *events)
    )
