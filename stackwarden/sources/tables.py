"""Readers for exported tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stackwarden.schemas import SCHEMAS
from stackwarden.sources.footers import check_footers

FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raises `SchemaError` if any file does not match it."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    check_footers(df)
    return df


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes each file once, including late-arriving files."""
    # By default Spark skips a file that arrives with a modification time over a week old.
    return spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a stream, with its declared schema."""
    # Use a glob so that the path can match either a single file or a directory.
    return (
        file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
