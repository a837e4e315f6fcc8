"""Tests that shards are balanced, stratified by source and independent of input partitioning."""

from collections import Counter

import pytest

from stackwarden.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, edge_case_documents
from tests.support import assert_same_rows, collect_sorted_rows

SOURCE_SIZES = {"hot": 1000, "mid": 333, "small": 41, None: 90, "single": 1}
ROWS = [
    (n, "text", None, source)
    for n, source in enumerate(
        name for name, size in SOURCE_SIZES.items() for _ in range(size)
    )
]


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple], num_shards: int
) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert {
        sizes[shard] - len(assignments) // num_shards for shard in range(num_shards)
    } <= {0, 1}
    assert sorted(assignments) == [
        (n, slot) for n in range(num_shards) for slot in range(sizes[n])
    ]


def test_sources_are_stratified_across_and_within_shards(scattered):
    assigned_df = assign_shards(documents(scattered, ROWS), 7, carry=["source"])
    rows = collect_sorted_rows(assigned_df, "shard", "slot", "source")
    assert_shards_balanced_and_contiguous([row[:2] for row in rows], 7)
    expected_order = sorted(
        ((rank + 0.5) / size, name or "")
        for name, size in SOURCE_SIZES.items()
        for rank in range(size)
    )
    assert [row[2] or "" for row in rows] == [source for _, source in expected_order]
    row_counts = Counter((shard, source) for shard, _, source in rows)
    for name, size in SOURCE_SIZES.items():
        assert all(abs(row_counts[shard, name] - size / 7) < 2 for shard in range(7))


def test_assignments_depend_on_seed_not_partitioning(spark, scattered):
    assignments = collect_sorted_rows(assign_shards(documents(spark, ROWS), 7))
    assert (
        collect_sorted_rows(
            assign_shards(documents(scattered, ROWS[::-1]).repartition(11), 7)
        )
        == assignments
    )
    reseeded = collect_sorted_rows(assign_shards(documents(spark, ROWS), 7, seed=1))
    assert len(set(assignments) & set(reseeded)) < 30


@pytest.mark.parametrize("shards", [3, 24])
def test_edge_case_rows_are_written_exactly_once(spark, tmp_path, shards):
    docs_df = edge_case_documents(spark)
    output_dir = str(tmp_path / "shards")
    write_shards(docs_df, shards, output_dir)
    written_df = spark.read.parquet(output_dir)
    assert_shards_balanced_and_contiguous(
        collect_sorted_rows(written_df, "shard", "slot"), shards
    )
    assert_same_rows(
        collect_sorted_rows(written_df, "document.*"), collect_sorted_rows(docs_df)
    )


def test_heavily_duplicated_row_is_distributed_evenly_across_shards(
    scattered, tmp_path
):
    rows = [*ROWS, *[(None, "copy", None, "mirror")] * 1400]
    output_dir = str(tmp_path / "shards")
    write_shards(documents(scattered, rows), 7, output_dir)
    written_df = scattered.read.parquet(output_dir)
    assert_shards_balanced_and_contiguous(
        collect_sorted_rows(written_df, "shard", "slot"), 7
    )
    duplicate_counts = Counter(
        collect_sorted_rows(written_df.where("document.text = 'copy'"), "shard")
    )
    assert duplicate_counts.total() == 1400 and all(
        abs(count - 200) < 3 for count in duplicate_counts.values()
    )
