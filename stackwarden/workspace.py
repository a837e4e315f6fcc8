"""Working directories on storage shared by all executors.

Intermediate results are written there rather than cached on executors, so that they survive
executor loss.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system."""
    file_system, location = hadoop_path(spark, source)
    if not file_system.rename(location, hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stackwarden-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/stackwarden/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, path: str | None) -> str:
    """Return a job's output directory: `path` if given, otherwise a new path on shared storage."""
    output_dir = path or new_folder(spark, "output")
    logger.info("Writing to %s", output_dir)
    return output_dir


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, frees upstream shuffle files and gives the planner accurate size
    statistics. The table is deleted when the enclosing `scratch_scope` exits or, if there is none,
    when the application ends.
    """
    return _write_scratch_table(df, _scratch_folder.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch tables on exit, so that long-running jobs do not accumulate them.

    Yields a variant of `materialize` that writes to the parent scope, for results that must outlive
    the block.
    """
    parent_scratch_dir = _scratch_folder.get()
    scratch_dir = new_folder(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield lambda df: _write_scratch_table(df, parent_scratch_dir)
    finally:
        _scratch_folder.reset(token)
        file_system, location = hadoop_path(spark, scratch_dir)
        file_system.delete(location, True)


def _write_scratch_table(df: DataFrame, scratch_dir: str | None) -> DataFrame:
    spark = df.sparkSession
    table_dir = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_folder(spark, "scratch")
    )
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    ):
        df.write.parquet(table_dir)
    if not scratch_dir:
        file_system, location = hadoop_path(spark, table_dir)
        file_system.deleteOnExit(location)
    return spark.read.schema(df.schema).parquet(table_dir)
