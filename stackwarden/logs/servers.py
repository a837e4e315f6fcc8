"""Startups and permission errors of the handle server and the web container."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    right,
    trim,
    when,
)

from stackwarden.functions.text import regexp_extract_or_null, matches
from stackwarden.functions.times import application_time, container_time
from stackwarden.logs.lines import LINE_KEY
from stackwarden.operators.ordered import collapse_runs, nearest_values

_LOADING_MARKER = " @ Loading "


def is_handle_startup() -> Column:
    """Whether a handle-server line names the configuration that a startup loads."""
    return col("line").contains(_LOADING_MARKER)


def is_container_startup() -> Column:
    """Check whether a web-container line marks a startup."""
    return matches(right("line", lit(4)), "(?i)load") & matches("line", "(?i)startup")


def mentions_permission() -> Column:
    """Check whether a line mentions permissions, e.g. after the server ran as the wrong user."""
    return matches("line", "(?i)permission")


def logged_errors(lines: DataFrame) -> DataFrame:
    """Return the line key and `ts` of each ERROR-level line with a valid leading timestamp."""
    errors = lines.where(matches("line", "^.{19},[0-9]{3} ERROR "))
    return (
        errors.select(*LINE_KEY, application_time("line").alias("ts"))
        .dropna()
        .distinct()
    )


def container_restarts(lines: DataFrame) -> DataFrame:
    """Return the line key and `restart_ts` of container startups with a valid leading timestamp."""
    startups = lines.where(is_container_startup())
    return (
        startups.select(*LINE_KEY, container_time("line").alias("restart_ts"))
        .dropna()
        .distinct()
    )


def permission_errors_by_startup(lines: DataFrame) -> DataFrame:
    """Summarize permission errors between each container startup and the next in the same file."""
    events = lines.where(is_container_startup() | mentions_permission()).distinct()
    events = events.withColumn("startup", when(is_container_startup(), col("line_no")))
    with_prev_startup = nearest_values(
        events, ["host", "file_name"], ["line_no"], "startup", before="since"
    )
    is_error = col("startup").isNull()
    return (
        with_prev_startup.groupBy(
            "host", "file_name", coalesce("startup", "since").alias("startup_no")
        )
        .agg(
            F.min(when(~is_error, col("line"))).alias("line"),
            count_if(is_error).alias("errors"),
            min_by("line", when(is_error, col("line_no"))).alias("first_error"),
        )
        .withColumnRenamed("startup_no", "line_no")
        .where(col("line_no").isNotNull())
    )


def handle_config_changes(lines: DataFrame) -> DataFrame:
    """Return each host's first handle-server startup and those where the loaded config changed."""
    loaded_config = trim(regexp_extract_or_null("line", f"{_LOADING_MARKER}(.*)"))
    startups = (
        lines.where(is_handle_startup())
        .select(
            *LINE_KEY,
            application_time("line").alias("ts"),
            loaded_config.alias("loaded"),
        )
        .dropna()
        .distinct()
    )
    runs = collapse_runs(startups, ["host"], ["ts", "file_name", "line_no"], "loaded")
    return runs.select(
        "host",
        "first.file_name",
        "first.line_no",
        "first.ts",
        "loaded",
        col("previous_value").alias("previous_loaded"),
    )
