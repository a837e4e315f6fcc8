"""Validate every file of a Parquet table against the declared schema.

Spark reads a column missing from a file as null, which would silently produce plausible zeros in
reports. Schema merging would not detect this either, since the other files supply the column.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from stackwarden.schemas import SchemaError
from stackwarden.sources.raw_files import FileSystemCache

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reading up to this many footers on the driver is faster than launching a Spark job.
MAX_DRIVER_FOOTERS = 32

# Stored types that Spark losslessly coerces to a declared type on read.
_TYPE_COERCIONS = {"int": "bigint", "timestamp": "timestamp_ntz"}


def check_footers(df: DataFrame) -> None:
    """Raise `SchemaError` if any input file of `df` has a missing column or a type mismatch."""
    spark, expected = df.sparkSession, dict(df.dtypes)
    paths = [unquote(path) for path in df.inputFiles()]
    if paths and not _is_arrow_accessible(paths[0]):
        errors = _schema_errors_via_spark(spark, paths, expected)
    elif len(paths) <= MAX_DRIVER_FOOTERS:
        errors = _iter_schema_errors(paths, expected)
    else:
        errors = _schema_errors_on_executors(spark, paths, expected)
    if error := next(filter(None, errors), None):
        raise SchemaError(error)


def _iter_schema_errors(
    paths: Iterable[str], expected: Mapping[str, str]
) -> Iterator[str | None]:
    file_systems = FileSystemCache()
    for path in paths:
        with file_systems.open(path) as file:
            fields = (
                field
                for field in pq.read_schema(file)
                if field.name.lower() in expected
            )
        actual = {
            f.name: from_arrow_type(f.type, prefer_timestamp_ntz=True) for f in fields
        }
        yield _file_schema_error(
            path,
            {name: dtype.simpleString() for name, dtype in actual.items()},
            expected,
        )


def _schema_errors_on_executors(
    spark: SparkSession, paths: Sequence[str], expected: Mapping[str, str]
) -> list[str]:
    def validate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = _iter_schema_errors(batch["path"].to_pylist(), expected)
            yield pa.record_batch({"problem": pa.array(errors, pa.string())})

    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    partitioned = paths_df.repartition(spark.sparkContext.defaultParallelism, "path")
    return [
        row.problem
        for row in partitioned.mapInArrow(validate, "problem string").dropna().take(1)
    ]


def _schema_errors_via_spark(
    spark: SparkSession, paths: Sequence[str], expected: Mapping[str, str]
) -> list[str | None]:
    """Validate each footer in its own small Spark job, for file systems only Spark can access."""

    def validate(path: str) -> str | None:
        return _file_schema_error(path, dict(spark.read.parquet(path).dtypes), expected)

    with ThreadPoolExecutor(MAX_DRIVER_FOOTERS) as pool:
        return list(pool.map(validate, paths))


def _is_arrow_accessible(path: str) -> bool:
    try:
        return FileSystemCache().describe(path).is_file
    except (pa.ArrowException, OSError):
        return False


def _file_schema_error(
    path: str, actual: Mapping[str, str], expected: Mapping[str, str]
) -> str | None:
    """Return a file's schema error message, or None. Partition columns in the path are skipped."""
    actual = {name.lower(): dtype for name, dtype in actual.items()}
    mismatches = [
        f"{name} is {actual.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected.items()
        if dtype not in (actual.get(name), _TYPE_COERCIONS.get(actual.get(name)))
        and f"/{name}=" not in path
    ]
    return f"{path}: {'; '.join(mismatches)}" if mismatches else None
