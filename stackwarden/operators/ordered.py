"""Order-dependent operations on groups of any size.

A window partitioned by a key sorts that key's rows in one task. These operators first
range-partition the rows into balanced chunks, so a large group may span several. They apply the
window within each chunk and propagate one summary row per chunk across chunk boundaries.

`keys` must not be null, and `order_by` must uniquely order the rows within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    last,
    lit,
    max_by,
    min_by,
    nullifzero,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from stackwarden.workspace import materialize

_CHUNK_COLUMN = "_chunk"


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `amount` within each group, treating null as 0."""
    chunked = _range_partition(df, keys, order_by)
    chunk_totals = chunked.groupBy(*keys, _CHUNK_COLUMN).agg(
        F.sum(amount).alias("_total")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_CHUNK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_carryover = _with_chunk_carryover(
        chunked, chunk_totals, keys, F.sum("_total").over(preceding_window)
    )
    chunk_window = Window.partitionBy(*keys, _CHUNK_COLUMN).orderBy(*order_by)
    local_total = F.sum(amount).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total = zeroifnull("_carried") + zeroifnull(local_total)
    return with_carryover.select(*df.columns, total.alias(output_col))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each group."""
    return running_total(df, keys, order_by, lit(1), output_col)


def nearest_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    *,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Add the nearest non-null `value_col` from the group's preceding rows, following rows, or both.

    `before` and `after` name the output columns. On the union of two tables this is an as-of join.
    """
    chunked = result = _range_partition(df, keys, order_by)
    non_null_sort_key = when(col(value_col).isNotNull(), struct(*order_by))
    for output_col, direction, boundary_agg in (
        (before, asc, max_by),
        (after, desc, min_by),
    ):
        if output_col is None:
            continue
        boundary_value = boundary_agg(value_col, non_null_sort_key)
        chunk_summaries = chunked.groupBy(*keys, _CHUNK_COLUMN).agg(
            boundary_value.alias("_edge")
        )
        carryover = _last_non_null("_edge", keys, [direction(_CHUNK_COLUMN)])
        local_value = _last_non_null(
            value_col,
            [*keys, _CHUNK_COLUMN],
            [direction(column) for column in order_by],
        )
        result = _with_chunk_carryover(result, chunk_summaries, keys, carryover)
        result = result.withColumn(output_col, coalesce(local_value, "_carried")).drop(
            "_carried"
        )
    return result.drop(_CHUNK_COLUMN)


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse a group's consecutive rows with the same non-null `value_col` (gaps and islands).

    Returns one row per run with the keys, the value, `run_no` (1-based), `length`,
    `previous_value`, and four structs of the `order_by` columns: the `first` and `last` rows of the
    run, and the `previous` and `next` rows adjacent to it.
    """
    chunked = _range_partition(df.select(*keys, *order_by, value_col), keys, order_by)
    chunk_window = Window.partitionBy(*keys, _CHUNK_COLUMN).orderBy(*order_by)
    is_run_start = ~col(value_col).eqNullSafe(lag(value_col).over(chunk_window))
    partial_runs = (
        chunked.withColumn("_opens", is_run_start)
        .withColumn("_piece", count_if("_opens").over(chunk_window))
        .groupBy(*keys, _CHUNK_COLUMN, "_piece", value_col)
        .agg(
            F.min(struct(*order_by)).alias("first"),
            F.max(struct(*order_by)).alias("last"),
            count("*").alias("length"),
        )
    )
    return _merge_partial_runs(
        _number_partial_runs(partial_runs, keys, value_col), keys, value_col
    )


def _number_partial_runs(
    partial_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add `run_no`, assigning the same number to all parts of a run that spans multiple chunks."""
    chunk_summaries = partial_runs.groupBy(*keys, _CHUNK_COLUMN).agg(
        min_by(value_col, "_piece").alias("_head"),
        max_by(value_col, "_piece").alias("_tail"),
        F.max("_piece").alias("_pieces"),
    )
    group_window = Window.partitionBy(*keys).orderBy(_CHUNK_COLUMN)
    continues_run = col("_head").eqNullSafe(lag("_tail").over(group_window))
    chunk_summaries = chunk_summaries.withColumn(
        "_opened", col("_pieces") - continues_run.cast("int")
    )
    offset = nullifzero(F.sum("_opened").over(group_window) - col("_pieces"))
    with_carryover = _with_chunk_carryover(partial_runs, chunk_summaries, keys, offset)
    return with_carryover.withColumn("run_no", zeroifnull("_carried") + col("_piece"))


def _merge_partial_runs(
    partial_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge partial runs, replicating each to its adjacent runs to avoid two joins."""
    previous, current, following = -1, 0, 1

    def col_at_offset(run_offset: int, column: str) -> Column:
        return when(col("_seen_as") == run_offset, col(column))

    return (
        partial_runs.withColumn(
            "_seen_as", explode(lit([previous, current, following]))
        )
        .groupBy(*keys, (col("run_no") - col("_seen_as")).alias("run_no"))
        .agg(
            F.min(col_at_offset(current, value_col)).alias(value_col),
            F.sum(col_at_offset(current, "length")).alias("length"),
            F.min(col_at_offset(previous, value_col)).alias("previous_value"),
            F.max(col_at_offset(previous, "last")).alias("previous"),
            F.min(col_at_offset(current, "first")).alias("first"),
            F.max(col_at_offset(current, "last")).alias("last"),
            F.min(col_at_offset(following, "first")).alias("next"),
        )
        .where(col("length").isNotNull())
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range bounds are sampled, so materialize the result to give all readers the same chunks.
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(_CHUNK_COLUMN, spark_partition_id()))


def _with_chunk_carryover(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str], carryover: Column
) -> DataFrame:
    """Add `_carried`, the value propagated from the group's other chunks, or null if none."""
    carryovers = summaries.select(
        *keys, _CHUNK_COLUMN, carryover.alias("_carried")
    ).dropna(subset="_carried")
    # Safe to broadcast: only one group can span each chunk boundary, so there are fewer carryover
    # rows than shuffle partitions.
    return df.join(broadcast(carryovers), [*keys, _CHUNK_COLUMN], "left")


def _last_non_null(
    value_col: str, keys: Sequence[str], order_by: Sequence[Column]
) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value_col, ignorenulls=True).over(preceding_window)
