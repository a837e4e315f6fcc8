"""Read rotated log files, plain or compressed, stored in one directory per host."""

import json
from collections.abc import Sequence
from datetime import datetime
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    get,
    least,
    lit,
    sequence,
    size,
    split,
    when,
    zeroifnull,
)

from stackwarden.functions.logic import any_of
from stackwarden.sources import raw_files
from stackwarden.sources.raw_files import (
    Listing,
    ListingStream,
    Search,
    FileSystemCache,
    normalize_location,
)
from stackwarden.workspace import materialize

FILE_KEY = ["host", "file_name"]

_ROOT_MARKER = "/./"
_BLOCK_SCHEMA = (
    "host string, file_name string, path string, start bigint, length bigint"
)


def read_log_files(
    spark: SparkSession,
    paths: Sequence[str],
    pattern: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Read log files as `host, file_name, line_no, line`, with 1-based line numbers per file.

    `paths` are files, globs or directories, searched recursively; any file name is supported.
    `pattern` filters file names by a glob such as 'app.log*', and `month` ('2025-01') selects files
    whose name contains a date in that month. Only a line feed terminates a line.

    A file's host is the first directory below the root, or the root's name for files directly in it.
    The root is the deepest common directory of `paths`, unless marked explicitly with `/./`, as in
    '/logs/./web1/log/app.log'. Raises `ValueError` if two files have the same host and name.
    """
    listing, key_columns = _plan_listing(
        [paths] if isinstance(paths, str) else paths, pattern or "*"
    )
    partitions = list(
        map(json.dumps, listing.divided(spark.sparkContext.defaultParallelism))
    )
    files = (
        spark.createDataFrame(pa.table({"listing": partitions}))
        .mapInArrow(raw_files.list_files, raw_files.LISTING_SCHEMA)
        .withColumns(key_columns)
    )
    if month:
        month_regex = datetime.strptime(month, "%Y-%m").strftime("[.-]%Y-?%m")
        files = files.where(col("file_name").rlike(month_regex))
    return read_numbered_lines(distinct_files(files))


def stream_log_listings(spark: SparkSession, log_dir: str, pattern: str) -> DataFrame:
    """Stream a full recursive listing of the log files in `log_dir` whenever new files arrive."""
    listing, key_columns = _plan_listing([log_dir], pattern)
    spark.dataSource.register(ListingStream)
    options = {
        "listing": json.dumps(listing),
        "tasks": spark.sparkContext.defaultParallelism,
    }
    return (
        spark.readStream.format(ListingStream.name())
        .load(**options)
        .withColumns(key_columns)
    )


def distinct_files(listing: DataFrame) -> DataFrame:
    """Deduplicate and materialize a file listing.

    Raises `ValueError` if two different paths map to the same host and file name.
    """
    files = materialize(
        listing.groupBy(*FILE_KEY).agg(
            F.min("path").alias("path"),
            F.max("path").alias("rival"),
            F.max("size").alias("size"),
        )
    )
    if conflict := files.where(col("path") != col("rival")).first():
        raise ValueError(
            f"{conflict.path} and {conflict.rival} would both be {conflict.file_name} of host {conflict.host}"
        )
    return files.drop("rival")


def read_numbered_lines(files: DataFrame) -> DataFrame:
    """Read numbered lines from the output of `distinct_files`, without storing or shuffling lines.

    Large uncompressed files are split into blocks. A first pass counts the line feeds in each block
    to determine its starting line number.
    """
    spark = files.sparkSession
    block_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    total_bytes, max_file_bytes = (
        files.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )
    num_partitions = max(
        total_bytes // block_bytes, spark.sparkContext.defaultParallelism
    )

    is_compressed = any_of(col("path").endswith(suffix) for suffix in raw_files.CODECS)
    last_byte = when(is_compressed, 0).otherwise(col("size") - 1)
    block_offsets = sequence(lit(0), last_byte, lit(block_bytes))
    blocks = (
        files.where(col("size") > 0)
        .withColumn("start", explode(block_offsets))
        .withColumn(
            "length", when(col("start") + block_bytes <= last_byte, block_bytes)
        )
        .select(*FILE_KEY, "path", "start", col("length").cast("bigint"))
    )
    if max_file_bytes <= block_bytes:
        blocks = blocks.withColumns(
            {"feeds": lit(None).cast("bigint"), "feeds_before": lit(0)}
        )
    else:
        newline_counts = blocks.repartition(num_partitions, "path", "start").mapInArrow(
            raw_files.count_line_feeds, f"{_BLOCK_SCHEMA}, feeds bigint"
        )
        file_window = Window.partitionBy("path").orderBy("start")
        line_offset = F.sum("feeds").over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        blocks = materialize(
            newline_counts.withColumn("feeds_before", zeroifnull(line_offset))
        )

    lines = blocks.repartition(num_partitions, "path", "start").mapInArrow(
        raw_files.read_lines,
        "host string, file_name string, line_no bigint, line binary",
    )
    return lines.withColumn("line", col("line").cast("string"))


def _plan_listing(
    paths: Sequence[str], pattern: str
) -> tuple[Listing, dict[str, Column]]:
    """Return the listing and the expressions that derive host and file name from `path`."""
    fs_cache = FileSystemCache()
    searches = {path: Search.parse(path, fs_cache) for path in paths}
    roots = [
        _resolve_root(path, search, fs_cache).split("/")
        for path, search in searches.items()
    ]
    segments = split("path", "/")
    host = get(segments, least(lit(len(commonprefix(roots))), size(segments) - 2))
    key_columns = {"host": host, "file_name": element_at(segments, -1)}
    return Listing(list(searches.values()), pattern), key_columns


def _resolve_root(path: str, search: Search, fs_cache: FileSystemCache) -> str:
    if _ROOT_MARKER in path:
        return normalize_location(path.partition(_ROOT_MARKER)[0])
    is_file = fs_cache.describe(search.location).is_file
    return search.location.rpartition("/")[0] if is_file else search.location
