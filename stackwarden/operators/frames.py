"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, struct
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as regex captures, for use in downstream filters.

    Predicate pushdown inlines a projected expression into every filter that references it. A
    generator acts as an optimization barrier, so these columns are evaluated once per row.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(F.array(computed)))


def literal_rows(
    spark: SparkSession, schema: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from plan literals, without starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    structs = [struct(*map(lit, row)).cast(row_type) for row in rows]
    array = F.array(*structs).cast(f"array<{row_type.simpleString()}>")
    return spark.range(1, numPartitions=1).where(lit(bool(rows))).select(inline(array))
