"""Aggregate over unions of sets without enumerating every owner-element pair.

`owner_sets` has `(owner, set_id)` and `set_elements` has `(set_id, element)`; neither has null ids,
and both may contain duplicates. A plain join would fan out to every owner-element pair in a set.
Instead, elements that belong to the same sets are pre-aggregated, owners of the same sets share one
computation, and an owner's largest set uses precomputed totals and is only probed for overlap.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from stackwarden.operators.frames import union_by_name
from stackwarden.operators.joins import semi_join, salted_join, skew_join
from stackwarden.workspace import materialize

AggregateFunction = Callable[[Column | str], Column]

# Sets with at most this many owners are replicated to each owner with a direct join.
FEW_OWNERS_THRESHOLD = 8


def union_totals(
    owner_sets: DataFrame,
    set_elements: DataFrame,
    by: Sequence[str] = (),
    **agg_specs: tuple[AggregateFunction, Column | str],
) -> DataFrame:
    """Aggregate the distinct elements across each owner's sets, grouped by the `by` columns.

    Each aggregate is `name=(function, column)`, where the function is `sum`, `min` or `max` and the
    column is an attribute of the element. Null is a valid grouping value in `by`. Intended for sets
    that usually have at most `FEW_OWNERS_THRESHOLD` owners, such as bundles of files: only owners
    of sets above the threshold use the more expensive overlap aggregation.
    """
    agg_funcs = {name: agg_func for name, (agg_func, _) in agg_specs.items()}
    # Wrap the grouping columns in structs to make joins and grouping null-safe.
    measures = set_elements.select(
        "set_id",
        "element",
        *map(struct, by),
        *(column for _, column in agg_specs.values()),
    ).toDF("set_id", "element", *by, *agg_specs)
    owner_sets = owner_sets.distinct()
    hot_sets = (
        owner_sets.groupBy("set_id").count().where(col("count") > FEW_OWNERS_THRESHOLD)
    )
    partial_results = []
    if not hot_sets.isEmpty():
        hot_set_owners = materialize(
            semi_join(owner_sets, hot_sets, "set_id").select("owner").distinct()
        )
        hot_owner_sets = materialize(semi_join(owner_sets, hot_set_owners, "owner"))
        owned_elements = semi_join(measures, hot_owner_sets, "set_id").distinct()
        partial_results.append(
            _aggregate_overlapping_sets(hot_owner_sets, owned_elements, by, agg_funcs)
        )
        owner_sets = skew_join(owner_sets, hot_set_owners, "owner", "left_anti")
    partial_results.append(
        salted_join(measures, owner_sets, "set_id", "element").drop("set_id").distinct()
    )
    owner_totals = (
        union_by_name(partial_results)
        .groupBy("owner", *by)
        .agg(*_aggregate_columns(agg_funcs))
    )
    return owner_totals.withColumns({name: col(name)[name] for name in by})


def union_sizes(
    owner_sets: DataFrame, set_elements: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct elements across each owner's sets.

    Returns `owner`, the non-null `by` columns of `set_elements`, `elements`, and `sets`, the number
    of contributing sets. Intended for heavily overlapping sets, such as group permissions.
    """
    owner_sets = materialize(owner_sets.distinct())
    owned_elements = (
        semi_join(set_elements, owner_sets, "set_id")
        .distinct()
        .withColumn("elements", lit(1))
    )
    return _aggregate_overlapping_sets(
        owner_sets, owned_elements, by, {"elements": F.sum}
    )


def _aggregate_overlapping_sets(
    owner_sets: DataFrame,
    set_elements: DataFrame,
    by: Sequence[str],
    agg_funcs: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Return `owner`, the `by` columns, the aggregates and the `sets` count.

    Both inputs must be deduplicated, and `owner_sets` must be materialized.
    """
    set_elements = materialize(_merge_equivalent_elements(set_elements, by, agg_funcs))
    owner_profiles = materialize(_profile_owners(owner_sets, set_elements))
    representatives = owner_profiles.groupBy("profile", "largest").agg(
        F.min("owner").alias("owner")
    )
    profile_sets = skew_join(owner_sets, representatives, "owner").drop("owner")
    is_largest = col("set_id") == col("largest")

    set_totals = set_elements.groupBy("set_id", *by).agg(*_aggregate_columns(agg_funcs))
    base_totals = skew_join(profile_sets, set_totals, "set_id")
    base_totals = base_totals.withColumns(
        {name: when(is_largest, col(name)) for name in agg_funcs}
    )

    other_elements = skew_join(
        profile_sets.where(~is_largest), set_elements, "set_id"
    ).drop("set_id")
    largest_set_elements = set_elements.select(
        "element", col("set_id").alias("largest"), *by
    )
    extra_elements = skew_join(
        other_elements.distinct(),
        largest_set_elements,
        largest_set_elements.columns,
        "left_anti",
    )

    profile_totals = (
        union_by_name([base_totals, extra_elements])
        .groupBy("profile", *by)
        .agg(*_aggregate_columns(agg_funcs), count("set_id").alias("sets"))
    )
    return skew_join(owner_profiles, profile_totals, "profile").select(
        "owner", *by, *agg_funcs, "sets"
    )


def _profile_owners(owner_sets: DataFrame, set_elements: DataFrame) -> DataFrame:
    """Return each owner's `largest` set and a `profile` hash shared by owners of the same sets."""
    with_set_sizes = skew_join(
        owner_sets, set_elements.groupBy("set_id").count(), "set_id"
    )
    return with_set_sizes.groupBy("owner").agg(
        _fingerprint("set_id").alias("profile"),
        max_by("set_id", struct("count", "set_id")).alias("largest"),
    )


def _merge_equivalent_elements(
    set_elements: DataFrame,
    by: Sequence[str],
    agg_funcs: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Aggregate elements with identical set membership into one representative element."""
    representatives = (
        set_elements.groupBy("element", *by, *agg_funcs)
        .agg(_fingerprint("set_id").alias("sets"))
        .groupBy("sets", *by)
        .agg(F.min("element").alias("element"), *_aggregate_columns(agg_funcs))
    )
    return skew_join(
        set_elements.drop(*agg_funcs), representatives.drop("sets"), ["element", *by]
    )


def _aggregate_columns(agg_funcs: Mapping[str, AggregateFunction]) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _fingerprint(member_col: str) -> Column:
    """Return an order-independent 128-bit hash of distinct group members without collecting them."""
    halves = (
        bit_xor(xxhash64(lit(half), member_col)).alias(half) for half in ("high", "low")
    )
    return struct(*halves)
