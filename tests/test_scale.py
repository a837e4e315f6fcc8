"""Test the query plan properties that jobs need in order to scale to large tables."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, sha1, when

from stackwarden.operators.joins import lookup, with_group_totals
from stackwarden.operators.ordered import number_rows
from stackwarden.operators.reach import AffectedKeys
from stackwarden.plans import activity, holdings, hosts, metadata, servers
from stackwarden.sinks.store import Store, Table
from stackwarden.workspace import settings
from tests.support import make_dataframe, collect_sorted_rows, sample_dir


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def make_skewed_dataframe(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(60_000, numPartitions=12).select(
        key.alias("key"), sha1(F.hex("id"))
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(scattered):
    skew_conf = {
        "spark.sql.shuffle.partitions": 20,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    names_df = (
        scattered.range(1000).select(col("id") % 500, F.hex("id")).toDF("key", "name")
    )
    with settings(scattered, skew_conf):
        result_df = lookup(
            make_skewed_dataframe(scattered).toDF("key", "text"), "key", names_df
        )
        assert "skew=true" in get_executed_plan(
            result_df.groupBy("key").agg(F.max("text"), F.max("name"))
        )


def test_unsalted_group_totals_use_skew_join_and_match_salted_totals(scattered):
    skew_conf = {
        "spark.sql.shuffle.partitions": 20,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    edge_cases_df = make_dataframe(
        scattered, "key bigint, text string", [(None, "a"), (-1, None), (1, "")] * 2
    )
    df = make_skewed_dataframe(scattered).toDF("key", "text").union(edge_cases_df)
    aggregations = {"size": (F.sum, lit(1)), "least": (F.min, "text")}
    with settings(scattered, skew_conf):
        unsalted_df = with_group_totals(df, "key", **aggregations)
        assert "skew=true" in get_executed_plan(unsalted_df)
        assert collect_sorted_rows(unsalted_df) == collect_sorted_rows(
            with_group_totals(df, "key", "text", **aggregations)
        )


def test_number_rows_distributes_hot_key_evenly(scattered):
    numbered_df = number_rows(
        make_skewed_dataframe(scattered).toDF("key", "text"), ["key"], ["text"], "n"
    )
    chunk_sizes_df = (
        scattered.read.parquet(*numbered_df.inputFiles())
        .groupBy("key", "_chunk")
        .count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 16_000
    assert (
        numbered_df.where("key = 0").agg(count_distinct("n"), F.max("n")).first()
        == (20_000,) * 2
    )


def test_field_and_type_filters_are_pushed_down(spark):
    plan = get_executed_plan(holdings.accession_years(spark, sample_dir("sf0.001")))
    assert re.search(r"PushedFilters: .*EqualTo\(metadata_field_id,\d+\)", plan)
    assert "EqualTo(resource_type_id,2)" in plan
    assert "metadata_value_id" not in plan


def test_all_listed_fields_share_one_scan(spark):
    plan = get_executed_plan(metadata.metadata_lists(spark, sample_dir("sf0.001")))
    assert plan.count("metadatavalue.parquet") == 1


@pytest.mark.parametrize("search", [activity.login_events, servers.permission_errors])
def test_log_searches_prune_by_file_name_and_do_not_shuffle(spark, search):
    plan = get_executed_plan(search(spark, sample_dir("sf0.001")))
    assert "StringStartsWith(file_name" in plan
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "parser", [hosts.disk_usage, hosts.connection_counts, hosts.generator_versions]
)
def test_command_output_is_parsed_before_any_shuffle(spark, parser):
    plan = get_executed_plan(parser(spark, sample_dir("sf0.001")))
    after_first_shuffle, _, scan_stage = plan.rpartition("Exchange")
    assert "stdout_text" not in after_first_shuffle
    assert "EqualTo(tool," in scan_stage


def test_table_with_time_column_skips_old_files(spark, tmp_path):
    table = Table("readings", "key int, ts timestamp_ntz", time_column="ts")
    store = Store(spark, str(tmp_path), [table])
    for day in (1, 2):
        with store.update() as transaction:
            hourly_rows = [(1, datetime(2025, 1, day, hour)) for hour in range(24)]
            transaction.write(table, make_dataframe(spark, table.schema, hourly_rows))
    batch_df = make_dataframe(spark, table.schema, [(1, datetime(2025, 1, 2, 20))])
    recent_df = store.current().read(
        table, AffectedKeys(batch_df, "key", since=col("ts"))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert len(recent_df.collect()) == 4
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 24
