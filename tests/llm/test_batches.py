"""Tests for mapping Python functions over slices and groups, with output buffered until all task input is read."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import floor, sqrt

from stackwarden.llm import batches
from stackwarden.workspace import settings
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("length", [1, batches.SLICE_BYTES])
def test_map_slices_consumes_all_input_before_yielding(length):
    stub_df = SimpleNamespace(mapInArrow=lambda task, schema: task)
    task = batches.map_slices(
        stub_df, "text", lambda batch: [batch["text"]], "text string"
    )
    texts = [letter * length for letter in "abcdef"]
    input_batches = iter(
        [pa.record_batch({"text": texts[start : start + 2]}) for start in (0, 2, 4)]
    )

    output_batches = task(input_batches)
    first_batch = next(output_batches)
    assert sum(1 for _ in input_batches) == 0
    assert (
        pa.Table.from_batches([first_batch, *output_batches])["text"].to_pylist()
        == texts
    )
    assert list(task(iter([]))) == []


def test_map_groups_processes_group_spanning_batches_once(scattered):
    def count_rows(group: pa.Table) -> pa.Table:
        return pa.table({"key": group["key"].unique(), "size": [len(group)]})

    df = scattered.range(400).select(floor(sqrt("id")).alias("key")).repartition("key")
    with settings(scattered, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = collect_sorted_rows(
            batches.map_groups(df, "key", count_rows, "key bigint, size bigint")
        )
    assert actual == [(key, 2 * key + 1) for key in range(20)]
