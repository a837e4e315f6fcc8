"""Joins for tables with skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    format_string,
    least,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from stackwarden.operators.frames import union_by_name

_SALT_COLUMN = "_salt"


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that is eligible for AQE skew handling.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. A join next to a `groupBy` on the same key meets neither
    condition, so a single task processes the hot key. Joining on `least(key, key)`, which equals
    the key but is a different expression to the planner, forces dedicated shuffles for the join.
    A side that Spark measures as small is still broadcast.
    """
    key_aliases = {key: f"_other_{key}" for key in _as_column_list(on)}
    conditions = [
        least(key, key) == least(alias, alias) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    spread_by: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner, left, semi or anti equi-join that does not depend on AQE.

    Each key's rows in `left` are distributed across shuffle partitions by a hash of `spread_by`.
    The key's few rows in `right` are replicated only for the salts that the key uses. `left` is
    read twice, unless Spark already knows that `right` is small enough to broadcast.
    """
    keys = _as_column_list(on)
    if _is_below_broadcast_limit(right):
        return left.join(broadcast(right), keys, how)
    salted = _with_salt(left, spread_by)
    replicated = salted.select(*keys, _SALT_COLUMN).distinct().join(right, keys)
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def with_group_totals(
    df: DataFrame,
    by: str | Sequence[str],
    spread_by: str | Sequence[str] = "",
    **agg_specs: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window but without sending a group to one task.

    Each aggregate is `name=(function, column)`, where the function can merge its own partial
    results, like `sum`, `min` and `max`. Rows with a null in `by` are dropped. `df` is read twice.

    With `spread_by`, every group is salted by those columns, which costs four shuffles of nearly
    all rows if most groups are small. Otherwise, one row per group is joined back with `skew_join`.
    """
    keys = _as_column_list(by)
    aggregates = [
        agg_func(column).alias(name) for name, (agg_func, column) in agg_specs.items()
    ]
    if not spread_by:
        return skew_join(df, df.groupBy(*keys).agg(*aggregates), keys)
    salted = _with_salt(df, spread_by)
    partial_totals = salted.groupBy(*keys, _SALT_COLUMN).agg(*aggregates)
    group_window = Window.partitionBy(*keys)
    group_totals = partial_totals.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in agg_specs.items()
        }
    )
    return salted.join(group_totals, [*keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def salt_count(df: DataFrame) -> int:
    """Return the number of salt buckets, which is the session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`, tolerating skew on either side."""
    keys = _as_column_list(on)
    return skew_join(left, right.select(*keys).distinct(), keys, "left_semi")


def lookup(
    df: DataFrame,
    on: str,
    *sources: DataFrame,
    strict: bool = False,
    spread_by: str = "",
) -> DataFrame:
    """Add the value columns of each source to `df`, preserving the row count.

    A key missing from a source gets null, and a duplicated key gets the minimum non-null value.
    With `strict`, a duplicated key fails the job instead, but only if `df` references it. All
    sources share one aggregation and one join, which is a `salted_join` if `spread_by` is set.
    """
    count_cols = {
        value_col: f"_rows_{index}"
        for index, source in enumerate(sources)
        for value_col in source.columns
        if value_col != on
    }
    tagged_sources = union_by_name(
        source.withColumn(f"_rows_{index}", lit(True))
        for index, source in enumerate(sources)
    )
    lookup_table = tagged_sources.groupBy(on).agg(
        *(F.min(value_col).alias(value_col) for value_col in count_cols),
        *(
            count(count_col).alias(count_col)
            for count_col in sorted(set(count_cols.values()))
        ),
    )
    if spread_by:
        joined = salted_join(df, lookup_table, on, spread_by, "left")
    else:
        joined = skew_join(df, lookup_table, on, "left")
    if strict:
        joined = joined.withColumns(
            {
                name: require_unique_match(name, col(count_col), on)
                for name, count_col in count_cols.items()
            }
        )
    return joined.drop(*count_cols.values())


def require_unique_match(value_col: str, match_count: Column, key: str) -> Column:
    """Return `value_col`, raising an error that identifies the key if multiple rows matched."""
    message = format_string(
        f"Ambiguous lookup of {value_col}: %s rows for {key} %s", match_count, key
    )
    return when(match_count > 1, raise_error(message)).otherwise(col(value_col))


def _is_below_broadcast_limit(df: DataFrame) -> bool:
    limit = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit


def _with_salt(df: DataFrame, spread_by: str | Sequence[str]) -> DataFrame:
    salt = pmod(xxhash64(*_as_column_list(spread_by)), lit(salt_count(df)))
    return df.withColumn(_SALT_COLUMN, salt)


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
