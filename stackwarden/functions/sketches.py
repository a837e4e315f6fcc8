"""Mergeable, bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

from stackwarden.functions.logic import any_of

# 2**14 registers take at most 16 KiB and give a standard error of 0.8%.
_PRECISION = 14


def distinct_sketch(*columns: str) -> Column:
    """Build a HyperLogLog sketch of `columns` combinations, skipping rows where any is null."""
    has_null = any_of(col(column).isNull() for column in columns)
    return hll_sketch_agg(when(~has_null, xxhash64(*columns)), _PRECISION)
