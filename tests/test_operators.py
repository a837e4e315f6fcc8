"""Test generic operators against brute-force results, including groups that span partitions."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from stackwarden.functions.times import time_bucket
from stackwarden.operators.frames import literal_rows
from stackwarden.operators.graphs import connected_components, follow_successors
from stackwarden.operators.joins import (
    lookup,
    salted_join,
    skew_join,
    with_group_totals,
)
from stackwarden.operators.ordered import collapse_runs, nearest_values, running_total
from stackwarden.operators.spelling import one_edit_pairs
from stackwarden.operators.timeline import sessionize_slots, aggregate_events_in_window
from stackwarden.operators.unions import union_sizes, union_totals
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows

MIDNIGHT = datetime(2025, 3, 9)


@pytest.fixture(scope="module")
def series() -> dict[str, list]:
    """Return values by key, including a hot key with runs of nulls longer than a partition."""
    rng = random.Random(1)
    hot_values = (
        [None] * 60
        + rng.choices([1, 2, None], k=40)
        + [1] * 120
        + [None] * 130
        + [2, None]
    )
    return {
        "a": [1, None, 2],
        "hot": hot_values,
        "y": [None],
        "z": rng.choices([1, 2, None], k=30),
    }


def series_to_dataframe(spark, series):
    rows = [
        (key, *entry) for key, values in series.items() for entry in enumerate(values)
    ]
    return make_dataframe(spark, "key string, place int, value int", rows)


def test_lookup_returns_min_value_and_preserves_all_rows(spark):
    df = literal_rows(spark, "id int", [(1,), (1,), (2,), (3,), (None,)])
    names_df = literal_rows(
        spark, "id int, name string", [(1, "b"), (1, None), (1, "a"), (None, "x")]
    )
    sizes_df = literal_rows(spark, "id int, size int", [(2, 7)])
    assert collect_sorted_rows(lookup(df, "id", names_df, sizes_df)) == [
        (None, None, None),
        (1, "a", None),
        (1, "a", None),
        (2, None, 7),
        (3, None, None),
    ]


def test_strict_lookup_fails_only_on_matched_duplicate_keys(spark):
    names_df = literal_rows(
        spark, "id int, name string", [(1, "a"), (1, "a"), (2, "b")]
    )
    unambiguous_df, ambiguous_df = (
        literal_rows(spark, "id int", [(key,)]) for key in (2, 1)
    )
    assert collect_sorted_rows(lookup(unambiguous_df, "id", names_df, strict=True)) == [
        (2, "b")
    ]
    with pytest.raises(
        SparkRuntimeException, match="Ambiguous lookup of name: 2 rows for id 1"
    ):
        lookup(ambiguous_df, "id", names_df, strict=True).collect()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(scattered, how):
    left = make_dataframe(
        scattered, "k string, a int", [("x", 1), ("x", 2), ("y", 3), (None, 4)]
    )
    right = make_dataframe(
        scattered, "k string, b int", [("x", 5), ("x", 6), ("z", 7), (None, 8)]
    )
    assert collect_sorted_rows(skew_join(left, right, "k", how)) == collect_sorted_rows(
        left.join(right, "k", how)
    )


def test_running_total_accumulates_across_partitions(scattered, series):
    df = series_to_dataframe(scattered, series)
    totals_df = running_total(df, ["key"], [desc("place")], col("value"), "total")
    assert collect_sorted_rows(totals_df, "key", "place", "total") == sorted(
        (key, len(values) - 1 - reverse_index, total)
        for key, values in series.items()
        for reverse_index, total in enumerate(
            accumulate(value or 0 for value in reversed(values))
        )
    )


def test_nearest_values_fills_across_all_null_partitions(scattered, series):
    def first_non_null(values):
        return next((value for value in values if value is not None), None)

    df = series_to_dataframe(scattered, series)
    result_df = nearest_values(
        df, ["key"], ["place"], "value", before="before", after="after"
    )
    assert collect_sorted_rows(result_df, "key", "place", "before", "after") == [
        (
            key,
            index,
            first_non_null(reversed(values[:index])),
            first_non_null(values[index + 1 :]),
        )
        for key, values in series.items()
        for index in range(len(values))
    ]


def test_collapse_runs_merges_runs_across_partitions(scattered, series):
    filled_series = {
        key: [value or 0 for value in values] for key, values in series.items()
    }
    expected = []
    for key, values in filled_series.items():
        start = 0
        for run_no, (value, run) in enumerate(groupby(values), start=1):
            end = start + len(list(run))
            previous_value = values[start - 1] if start else None
            next_start = end if end < len(values) else None
            expected.append(
                (
                    key,
                    run_no,
                    value,
                    end - start,
                    previous_value,
                    start,
                    end - 1,
                    next_start,
                )
            )
            start = end
    runs_df = collapse_runs(
        series_to_dataframe(scattered, filled_series), ["key"], ["place"], "value"
    )
    boundary_cols = ["first.place", "last.place", "next.place"]
    assert (
        collect_sorted_rows(
            runs_df,
            "key",
            "run_no",
            "value",
            "length",
            "previous_value",
            *boundary_cols,
        )
        == expected
    )


def test_gap_equal_to_timeout_continues_session(scattered):
    offsets = [0, 600, 1201, 1201, 1800, 2400, 9000]
    rows = [("k", MIDNIGHT + timedelta(seconds=offset)) for offset in offsets]
    slots_df = (
        make_dataframe(scattered, "key string, ts timestamp_ntz", rows)
        .groupBy("key", time_bucket(col("ts"), 600))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n"),
        )
    )
    sessions_df = (
        sessionize_slots(slots_df, "key", 600).groupBy("session_start").sum("n")
    )
    assert collect_sorted_rows(sessions_df) == [
        (rows[0][1], 2),
        (rows[2][1], 4),
        (rows[6][1], 1),
    ]


@pytest.mark.parametrize("before, after", [(900, 0), (0, 3600), (50_000, 1)])
def test_events_in_window_are_counted_across_time_buckets(scattered, before, after):
    rng = random.Random(before)

    def generate_events():
        offsets = (
            900 * rng.randrange(-60, 60) + rng.choice([-1, 0, 1]) for _ in range(150)
        )
        return [
            (rng.choice("aab"), MIDNIGHT + timedelta(seconds=offset))
            for offset in offsets
        ]

    rows = generate_events()
    events = generate_events()
    expected = []
    for key, ts in sorted(rows):
        in_window = [
            t
            for k, t in events
            if k == key and -before <= (t - ts).total_seconds() <= after
        ]
        expected.append(
            (
                key,
                ts,
                len(in_window),
                min(in_window, default=None),
                max(in_window, default=None),
            )
        )
    input_dfs = (
        make_dataframe(scattered, "key string, ts timestamp_ntz", data)
        for data in (rows, events)
    )
    assert (
        collect_sorted_rows(
            aggregate_events_in_window(*input_dfs, "key", before=before, after=after)
        )
        == expected
    )


def test_connected_components_handles_chain_star_and_cycle(spark):
    chain = range(100, 200)
    star = range(-50, 0)
    cycle = range(7, 10)
    edges = [
        *((node, node + 1) for node in chain[:-1]),
        *((-1, node) for node in star),
        *[(7, 8), (8, 9), (9, 7), (8, 7), (500, 500), (600, None)],
    ]
    components_df = connected_components(
        make_dataframe(spark, "node bigint, neighbor bigint", edges)
    )
    assert collect_sorted_rows(components_df) == [
        (node, nodes[0], len(nodes)) for nodes in (star, cycle, chain) for node in nodes
    ]


def test_follow_successors_returns_terminal_node_or_null_for_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(33)]
    cyclic_edges = [
        (50, 51),
        (51, 52),
        (52, 53),
        (53, 54),
        (54, 52),
        (60, 61),
        (61, 60),
    ]
    paths_df = follow_successors(
        make_dataframe(
            spark, "node bigint, successor bigint", chain_edges + cyclic_edges
        )
    )
    assert collect_sorted_rows(paths_df) == [
        *((node, 33, 33 - node) for node, _ in chain_edges),
        *((node, None, None) for node, _ in cyclic_edges),
    ]


def test_union_sizes_count_shared_elements_once(scattered):
    rng = random.Random(2)
    set_ids = [0] * 4 + list(range(9))
    owner_sets = [(rng.randrange(30), rng.choice(set_ids)) for _ in range(80)]
    set_elements = [
        (rng.choice(set_ids[:-1]), rng.randrange(25), rng.choice("xy"))
        for _ in range(120)
    ]
    expected_unions = defaultdict(set)
    for owner, owned_set_id in owner_sets:
        for set_id, element, kind in set_elements:
            if set_id == owned_set_id:
                expected_unions[owner, kind].add((element, set_id))
    sizes_df = union_sizes(
        make_dataframe(scattered, "owner int, set_id int", owner_sets),
        make_dataframe(scattered, "set_id int, element int, kind string", set_elements),
        by=["kind"],
    )
    assert collect_sorted_rows(sizes_df) == sorted(
        (*key, *(len(set(values)) for values in zip(*pairs)))
        for key, pairs in expected_unions.items()
    )


def test_union_totals_handles_low_and_high_fanout_sets(scattered):
    rng = random.Random(5)
    owner_sets = [
        (rng.randrange(40), rng.choice([0] * 9 + list(range(20)))) for _ in range(90)
    ]
    set_elements = [
        (rng.randrange(20), rng.randrange(25), rng.choice(["x", None]))
        for _ in range(200)
    ]
    expected_unions = defaultdict(set)
    for owner, owned_set_id in owner_sets:
        for set_id, element, kind in set_elements:
            if set_id == owned_set_id:
                expected_unions[owner, kind].add(element)
    totals_df = union_totals(
        make_dataframe(scattered, "owner int, set_id int", owner_sets),
        make_dataframe(scattered, "set_id int, element int, kind string", set_elements),
        by=["kind"],
        total=(F.sum, "element"),
        least=(F.min, "element"),
    )
    assert_same_rows(
        collect_sorted_rows(totals_df),
        [
            (*key, sum(elements), min(elements))
            for key, elements in expected_unions.items()
        ],
    )


def test_union_operators_avoid_join_explosion_on_large_shared_set(spark):
    large_set_df = spark.range(100_000).select(
        lit(0).cast("bigint").alias("set_id"), "id"
    )
    schema = "set_id bigint, id bigint"
    owner_sets_df = large_set_df.union(literal_rows(spark, schema, [(1, 7)])).toDF(
        "set_id", "owner"
    )
    set_elements_df = large_set_df.union(
        literal_rows(spark, schema, [(1, 1), (1, -1)])
    ).toDF("set_id", "element")
    totals_df = union_totals(owner_sets_df, set_elements_df, elements=(F.sum, lit(1)))
    for sizes_df in (totals_df, union_sizes(owner_sets_df, set_elements_df)):
        assert collect_sorted_rows(sizes_df.groupBy("elements").count()) == [
            (100_000, 99_999),
            (100_001, 1),
        ]


@pytest.mark.parametrize("second_set", ["-1", "id + 1"])
def test_union_totals_avoids_join_explosion_on_overlapping_sets(spark, second_set):
    pairs_df = spark.range(100_000).selectExpr(
        f"explode(array(0, {second_set})) AS set_id", "id"
    )
    owner_sets_df = pairs_df.toDF("set_id", "owner")
    set_elements_df = pairs_df.toDF("set_id", "element")
    totals_df = union_totals(
        owner_sets_df, set_elements_df, n=(F.sum, lit(1)), top=(F.max, "element")
    )
    assert collect_sorted_rows(totals_df.groupBy("n", "top").count()) == [
        (100_000, 99_999, 100_000)
    ]


def test_salting_preserves_join_results_and_group_totals(scattered):
    rows = [(n, 0 if n % 3 == 0 else n % 17 or None) for n in range(300)]
    left = make_dataframe(scattered, "n int, key int", rows)
    right = make_dataframe(
        scattered, "key int, name string", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted_df = salted_join(left, right, "key", "n", how)
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            left.join(right, "key", how)
        )
    totals_df = with_group_totals(left, "key", "n", total=(F.sum, "n"))
    assert collect_sorted_rows(totals_df, "n", "total") == [
        (n, sum(m for m, other_key in rows if other_key == key))
        for n, key in rows
        if key is not None
    ]


def test_one_edit_pairs_compares_long_strings_in_one_pass(spark):
    prefix = "".join(random.Random(1).choices("abé", k=400_000))
    texts = [(prefix + suffix,) for suffix in ("xa", "xb", "yzz")]
    pairs_df = one_edit_pairs(make_dataframe(spark, "text string", texts), "text")
    assert [(a[-2:], b[-2:]) for a, b in collect_sorted_rows(pairs_df)] == [
        ("xa", "xb")
    ]


def test_one_edit_pairs_matches_brute_force(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(3)
    texts = {"".join(rng.choices("ab𝛼｢ ", k=rng.randint(1, 5))) for _ in range(200)}
    texts = sorted(texts | {"x" * 3000 + "a", "x" * 3000 + "b", "x" * 3000})
    pairs_df = one_edit_pairs(
        make_dataframe(spark, "text string", [(text,) for text in texts]), "text"
    )
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    ]
