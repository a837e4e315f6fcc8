"""Helpers for log lines with the schema `host, file_name, line_no, line`.

The first three columns form the line key. A line can be delivered more than once, and its
duplicates are identical.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from stackwarden.functions.logic import any_of
from stackwarden.workspace import settings

LogNames = Mapping[str, str]

APPLICATION_LOG = "application"
HANDLE_LOG = "handle"
CONTAINER_LOG = "container"
RENDERER_LOG = "renderer"

# Default file name prefix for each log kind. Sites can override these.
LOG_NAMES: LogNames = MappingProxyType(
    {
        APPLICATION_LOG: "app.log",
        HANDLE_LOG: "handle-plugin.log",
        CONTAINER_LOG: "catalina.out",
        RENDERER_LOG: "cocoon.log",
    }
)

LINE_KEY = ("host", "file_name", "line_no")

# Clocks drift and timestamps can be malformed, so "first" and "last" are based on file order.
LOG_ORDER = ("file_name", "host", "line_no")

# Estimated size of the columns other than `line`, and copies of each row that a task holds in
# memory while grouping and sorting.
_ROW_BYTES = 100
_COPIES_IN_MEMORY = 4

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def resolve_log_names(overrides: LogNames) -> LogNames:
    """Merge site overrides into the default log names. Raises `ValueError` for an unknown kind."""
    if unknown := sorted(overrides.keys() - LOG_NAMES.keys()):
        raise ValueError(
            f"Expected kinds of log among {list(LOG_NAMES)}, got {unknown}"
        )
    return {**LOG_NAMES, **overrides}


def is_log_kind(names: LogNames, *kinds: str) -> Column:
    """Check whether a line's file name starts with the prefix of any of `kinds`."""
    return any_of(
        col("file_name").startswith(resolve_log_names(names)[kind]) for kind in kinds
    )


def log_kind(names: LogNames) -> Column:
    """Return the log kind with the longest prefix match on a line's file name, or 'other'."""
    longest_first = sorted(
        LOG_NAMES, key=lambda kind: -len(resolve_log_names(names)[kind])
    )
    kind_cases = (when(is_log_kind(names, kind), kind) for kind in longest_first)
    return coalesce(*kind_cases, lit("other"))


def estimate_partition_count(lines: DataFrame) -> int:
    """Estimate how many partitions `lines` needs to keep per-task memory bounded.

    Logs compress too well to rely on their on-disk or shuffle size, so this scans them once.
    """
    spark = lines.sparkSession
    total_bytes = zeroifnull(F.sum(octet_length("line"))) + count("*") * _ROW_BYTES
    memory_bytes = lines.agg(total_bytes).first()[0] * _COPIES_IN_MEMORY
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return max(
        memory_bytes // max_partition_bytes + 1, spark.sparkContext.defaultParallelism
    )


@contextmanager
def dealing_lines(lines: DataFrame) -> Iterator[int]:
    """Yield `estimate_partition_count(lines)` and split scans in the block by uncompressed size.

    A task that shuffles lines to hundreds of partitions buffers one copy of its entire input, which
    is many times the on-disk size that Spark uses to split files.
    """
    spark = lines.sparkSession
    num_partitions = estimate_partition_count(lines)
    current_min = int(
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    with settings(
        spark,
        {_MIN_PARTITIONS_CONF: max(num_partitions // _COPIES_IN_MEMORY, current_min)},
    ):
        yield num_partitions
