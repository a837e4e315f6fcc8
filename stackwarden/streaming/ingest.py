"""Ingest rotated log files into the `log_line` table exactly once as they arrive.

Each batch is first written to a staging directory, then committed by recording its source files in
a ledger. Only then are its part files moved into the table, where other streams can see them. On
restart, an uncommitted batch is reprocessed, and a committed one only has its remaining part files
moved.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from stackwarden.logs.lines import LogNames, log_kind
from stackwarden.schemas import SCHEMAS
from stackwarden.sinks.store import Store, Table
from stackwarden.sources.log_files import FILE_KEY, distinct_files, read_numbered_lines
from stackwarden.streaming.runner import run_stream
from stackwarden.workspace import hadoop_path, materialize, move_file, scratch_scope

INGESTED_FILES = Table(
    "files", "host string, file_name string, delivery bigint, staged_as string"
)


def ingest_log_files(
    listings: DataFrame, data_dir: str, names: LogNames, every: str | None = None
) -> DataFrame:
    """Append new files from `stream_log_listings` to the table in `data_dir` and return the table.

    In addition to the standard columns, each line gets a `log_kind` based on the site's `names`.
    """
    spark = listings.sparkSession
    kind = log_kind(names)
    table = f"{data_dir}/log_line.parquet"
    state_dir = f"{data_dir}/_log_ingest"
    store = Store(spark, state_dir, [INGESTED_FILES])
    file_system, location = hadoop_path(spark, table)
    file_system.mkdirs(location)

    def ingest_batch(listing: DataFrame, _: int) -> None:
        ingested = store.current().read(INGESTED_FILES)
        last_commit = ingested.agg(F.max("delivery"), max_by("staged_as", "delivery"))
        last_delivery_id, staging_name = last_commit.first()
        if last_delivery_id:
            _move_part_files(spark, f"{state_dir}/{staging_name}", table)
        with scratch_scope(spark):
            new_files = materialize(
                distinct_files(listing).join(ingested, FILE_KEY, "left_anti")
            )
            if new_files.isEmpty():
                return
            staging_name = f"staged-{uuid.uuid4().hex}"
            read_numbered_lines(new_files).withColumn("log_kind", kind).write.parquet(
                f"{state_dir}/{staging_name}"
            )
            commit_columns = {
                "delivery": lit((last_delivery_id or 0) + 1),
                "staged_as": lit(staging_name),
            }
            with store.update() as txn:
                txn.write(INGESTED_FILES, new_files.withColumns(commit_columns))
        _move_part_files(spark, f"{state_dir}/{staging_name}", table)

    run_stream(listings.writeStream.foreachBatch(ingest_batch), state_dir, every)
    return spark.read.schema(f"{SCHEMAS['log_line']}, log_kind string").parquet(table)


def _move_part_files(spark: SparkSession, staged: str, table: str) -> None:
    file_system, staging_path = hadoop_path(spark, staged)
    for status in file_system.listStatus(staging_path):
        if (name := status.getPath().getName()).startswith("part-"):
            move_file(spark, f"{staged}/{name}", f"{table}/{name}")
