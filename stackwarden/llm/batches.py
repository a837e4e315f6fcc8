"""Helpers for vectorized text processing that slice Arrow batches to bound worker memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


class _PickleByValue:
    """Serializes a value along with its class definition and unpickles as the wrapped value."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Each worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def compute_slice_ranges(values: pa.Array) -> list[slice]:
    """Return slices of about `SLICE_BYTES` over a text or list array, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // SLICE_BYTES
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return [slice(start, end) for start, end in pairwise(offsets)]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` in slices sized by its first (text) argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = compute_slice_ranges(columns[0])
        results = [
            func(*(column[row_slice] for column in columns)) for row_slice in slices
        ]
        _release_arrow_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)


def map_slices(
    df: DataFrame,
    payload_col: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Apply `func`, which returns the output columns, to row slices sized by `payload_col`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in compute_slice_ranges(batch[payload_col]):
            yield pa.record_batch(list(func(batch[row_slice])), schema=arrow_schema)
        _release_arrow_memory()

    return df.mapInArrow(
        lambda batches: _buffer_outputs(batches, process_batch, arrow_schema), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Like `applyInArrow`, for large results. `df` must be partitioned by the integer `key`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[key]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))

    def process_group(group: pa.Table) -> list[pa.RecordBatch]:
        return func(group).cast(arrow_schema).to_batches()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_by_key = groupby(split_by_key(batches), lambda run: run[key][0].as_py())
        groups = (pa.Table.from_batches(runs) for _, runs in runs_by_key)
        yield from _buffer_outputs(groups, process_group, arrow_schema)
        _release_arrow_memory()

    return df.sortWithinPartitions(key).mapInArrow(apply, schema)


def to_python_list(values: pa.Array) -> list:
    """Convert an Arrow string or binary array to a Python list."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def split_bytes(data: bytes | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a binary array without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _buffer_outputs(
    inputs: Iterator, func: Callable[..., Iterable[pa.RecordBatch]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Apply `func` to each input and yield the outputs in order once all input has been read.

    A worker that writes megabytes while unread input overflows its socket can deadlock, because
    the socket stops receiving ACKs. Earlier outputs are therefore buffered in a temporary file.
    """
    if (current_input := next(inputs, None)) is None:
        return
    with SpooledTemporaryFile(SLICE_BYTES) as spill_file:
        with pa.ipc.new_stream(spill_file, schema) as writer:
            for next_input in inputs:
                for batch in func(current_input):
                    writer.write_batch(batch)
                current_input = next_input
        spill_file.seek(0)
        yield from pa.ipc.open_stream(spill_file)
    yield from func(current_input)


def _release_arrow_memory() -> None:
    """Release unused Arrow memory so idle pooled workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
