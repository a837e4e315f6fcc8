"""Test that estimates stay within error bounds and models outperform baselines on held-out data."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, explode, format_string, lit, when

from stackwarden.catalog import recommendations, work_types
from stackwarden.logs.security import frequent_failure_sources
from stackwarden.plans import activity, curation, hosts, sql
from stackwarden.plans.common import open_catalog
from stackwarden.workspace import materialize
from tests.messy_tables import write_messy_tables
from tests.support import (
    make_dataframe,
    make_registry_rows,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    values,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir("sf0.1")
    tmp_dir = tmp_path_factory.mktemp(request.param)
    return (
        write_messy_tables(tmp_dir, seed=2)
        if request.param == "messy"
        else write_tables(tmp_dir)
    )


def exact(query_name: str, data_dir: str) -> list[tuple]:
    return run_sql(sql.build_sql(query_name), data_dir)[1]


def test_active_users(spark, data_dir):
    estimated = dict(activity.active_users_approx(spark, data_dir).collect())
    assert estimated == pytest.approx(
        dict(exact("exact_active_users", data_dir)), rel=0.05, abs=2
    )


def test_stored_daily_sketches_work_without_logs_and_are_idempotent(spark, tmp_path):
    logs_dir = sample_dir("sf0.001")
    empty_dir = write_tables(tmp_path / "empty")
    first_run, *reruns = (
        collect_sorted_rows(
            activity.active_users_approx(spark, source_dir, out=str(tmp_path / "out"))
        )
        for source_dir in (logs_dir, empty_dir, logs_dir)
    )
    assert first_run and reruns == [first_run, first_run]


def test_field_cardinality(spark, data_dir):
    estimated = collect_sorted_rows(curation.field_cardinality_approx(spark, data_dir))
    expected = sorted(exact("exact_field_cardinality", data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    for estimated_row, expected_row in zip(estimated, expected):
        assert estimated_row[3:] == pytest.approx(expected_row[3:], rel=0.05)


def test_connection_quantiles(spark, data_dir):
    totals_by_host = defaultdict(list)
    for _, host, _, total in sorted(
        exact("connection_reading", data_dir), key=lambda row: row[3]
    ):
        totals_by_host[host].append(total)
        totals_by_host[None].append(total)
    estimated = hosts.connection_quantiles_approx(spark, data_dir).collect()
    assert Counter(row.host for row in estimated) == Counter(list(totals_by_host))
    for row in estimated:
        sorted_totals, n = totals_by_host[row.host], len(totals_by_host[row.host])
        assert (row.readings, row.max_total) == (n, sorted_totals[-1])
        for estimate, q in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            within_tolerance = [
                t
                for rank, t in enumerate(sorted_totals, 1)
                if abs(rank - q * n) <= 0.005 * n + 1
            ]
            assert estimate in within_tolerance


def test_frequent_failure_sources(spark, data_dir):
    exact_counts = dict(exact("exact_failure_sources", data_dir))
    n = sum(exact_counts.values())
    estimated = dict(
        activity.frequent_failure_sources_approx(spark, data_dir).collect()
    )
    assert {
        address for address, count in exact_counts.items() if count >= 0.01 * n
    } <= set(estimated)
    for address, count in estimated.items():
        assert exact_counts[address] >= 0.005 * n >= abs(count - exact_counts[address])


def test_frequent_sources_are_detected_with_more_addresses_than_counters(spark):
    bucket = col("id") % 1000
    unique_address = col("id").cast("string")
    address = (
        when(bucket < 10, "1.1").when(bucket < 14, "2.2").otherwise(unique_address)
    )
    line = format_string(":ip_addr=%s:failed_login:", address)
    lines_df = spark.range(200_000).select(lit("web"), lit("app.log"), "id", line)
    sources_df = frequent_failure_sources(
        lines_df.toDF("host", "file_name", "line_no", "line"), 0.01
    )
    assert dict(sources_df.collect()) == {"1.1": pytest.approx(2000, abs=100)}


def test_type_suggestions_outperform_majority_class_baseline(spark):
    suggestions = curation.item_type_suggestions(spark, sample_dir("sf0.01")).collect()
    held_out = [row for row in suggestions if row.actual_type]
    correct_count = sum(row.suggested_type == row.actual_type for row in held_out)
    [(_, majority_count)] = Counter(row.actual_type for row in held_out).most_common(1)
    assert correct_count > majority_count + 0.15 * len(held_out)
    assert all(0 < row.confidence <= 1 for row in suggestions)


def test_type_suggestions_ignore_held_out_labels(spark, tmp_path):
    items = {
        1: ("Soil", "Map"),
        2: ("Bees", "Thesis"),
        3: ("Bees", "Thesis"),
        4: ("!?", None),
        5: ("SOIL, again", "Secret"),
        6: (" ", "Map"),
    }
    metadata_rows = [
        (2, item_id, field, text)
        for item_id, texts in items.items()
        for field, text in zip(("dc.title", "dc.type"), texts)
    ]
    tables = {
        "registry_entry": make_registry_rows(),
        "metadatavalue": values(*metadata_rows),
    }
    data_dir = write_tables(tmp_path, item=[(item_id,) for item_id in items], **tables)
    assert collect_sorted_rows(curation.item_type_suggestions(spark, data_dir)) == [
        (4, None, "Thesis", pytest.approx(2 / 3)),
        (5, "Secret", "Map", pytest.approx((1 + 2 * 1 / 3) / (1 + 2))),
    ]
    assert curation.item_type_suggestions(spark, data_dir, hold_out_every=1).isEmpty()


def test_word_shared_by_all_labels_does_not_cause_join_explosion(spark):
    id_str = col("id").cast("string")
    titles_df = spark.range(40_000).select(
        col("id").alias("item_id"),
        explode(array(lit(""), lit("the"), id_str)).alias("word"),
        id_str.alias("label"),
    )
    suggestions_df = work_types.predict_work_types(
        titles_df, materialize(work_types.train(titles_df))
    )
    assert suggestions_df.where("suggested_type = actual_type").count() == 40_000


def test_recommendations_outperform_popularity_baseline_on_held_out_subscriptions(
    spark,
):
    data_dir = sample_dir("sf0.01")
    pairs = recommendations.get_subscription_pairs(
        open_catalog(spark, data_dir)
    ).collect()
    held_out = {
        (user, collection) for user, collection, link_id in pairs if link_id % 5 == 0
    }
    train_by_user = defaultdict(set)
    for user, collection, link_id in pairs:
        if link_id % 5:
            train_by_user[user].add(collection)
    subscriber_counts = Counter(
        collection for subscribed in train_by_user.values() for collection in subscribed
    )
    popularity_ranking = sorted(
        subscriber_counts,
        key=lambda collection: (-subscriber_counts[collection], collection),
    )

    rows = collect_sorted_rows(curation.subscription_recommendations(spark, data_dir))
    recommended_by_user = defaultdict(list)
    for user, _, collection, score in rows:
        recommended_by_user[user].append((-score, collection))
    assert recommended_by_user.keys() == train_by_user.keys()
    model_hits = baseline_hits = 0
    for user, ranked in recommended_by_user.items():
        candidates = [
            collection
            for collection in popularity_ranking
            if collection not in train_by_user[user]
        ]
        recommended = {collection for _, collection in ranked}
        assert (
            ranked == sorted(ranked)
            and len(recommended) == 5
            and recommended <= set(candidates)
        )
        model_hits += sum((user, collection) in held_out for collection in recommended)
        baseline_hits += sum(
            (user, collection) in held_out for collection in candidates[:5]
        )
    assert model_hits > 2 * baseline_hits


def test_top_k_recommendations_are_prefix_of_full_ranking(scattered):
    pairs = [
        (p, c) for p in range(1, 25) for c in range(1, 13) if p % c == 0 or p == 23
    ]
    pairs_df = make_dataframe(
        scattered, "eperson_id bigint, collection_id bigint", pairs
    )
    top_two, full_ranking = (
        collect_sorted_rows(recommendations.recommend_for_subscribers(pairs_df, k))
        for k in (2, 12)
    )
    assert len(full_ranking) == 24 * 12 - len(pairs)
    assert top_two == [row for row in full_ranking if row[1] <= 2]
