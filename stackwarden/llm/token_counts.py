"""Exact document frequencies for token sets, computed without shuffling one row per token.

1. The sets are hash-partitioned into packs of bounded size, and each pack counts its tokens.
2. The partial counts are shuffled by token range, one row per pack and range, and summed. A token
   that occurs in every set therefore arrives only once per pack and cannot skew a task.
3. The totals of tokens that occur in several sets are sent back to the packs that contain them.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stackwarden.llm.batches import (
    lengths_to_offsets,
    map_groups,
    to_python_list,
    split_bytes,
)
from stackwarden.llm.documents import serial
from stackwarden.llm.words import TokenSets
from stackwarden.operators.joins import salt_count
from stackwarden.workspace import materialize, scratch_scope, settings

PACK_BYTES = 4 << 20

# Estimated size of a row's other columns, so that empty sets also count toward a pack's size.
_ROW_BYTES = 100


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of 64-bit integers as one binary value that is opaque to Spark."""
    return split_bytes(pa.py_buffer(values), offsets * values.itemsize)


def map_with_doc_frequencies(
    df: DataFrame,
    func: Callable[[pa.Table, TokenSets, np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Map each pack of rows to the columns returned by `func(rows, token_sets, doc_freqs)`.

    `df` must have a `tokens` column of hashes serialized with `packed`. `doc_freqs` gives, for each
    token of each set in the pack, the number of rows in all of `df` that contain it.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_pack(rows: pa.Table, totals: pa.Table) -> pa.Table:
        token_sets = TokenSets(*_unpack_column(rows["tokens"]))
        shared_tokens, counts = (
            _unpack_column(totals[name])[0] for name in ("shared", "holders")
        )
        indices = (
            pc.index_in(token_sets.tokens, pa.array(shared_tokens))
            .fill_null(-1)
            .to_numpy()
        )
        return pa.table(
            list(func(rows, token_sets, np.append(counts, 1)[indices])),
            schema=arrow_schema,
        )

    with scratch_scope(df.sparkSession) as persist:
        row_bytes = octet_length("tokens").cast("bigint") + _ROW_BYTES
        with_sizes = materialize(df.select("*", serial(), row_bytes.alias("weight")))
        total_bytes = with_sizes.agg(zeroifnull(F.sum("weight"))).first()[0]
        num_packs = max(total_bytes // PACK_BYTES + 1, salt_count(df))
        packs = with_sizes.withColumn(
            "pack", pmod(xxhash64("serial"), num_packs)
        ).repartition("pack")
        partial_counts = map_groups(
            packs,
            "pack",
            lambda rows: _count_by_range(rows, num_packs),
            "token_range bigint, origin bigint, tokens binary, counts binary",
        ).repartition("token_range")
        totals = map_groups(
            partial_counts,
            "token_range",
            _sum_counts,
            "origin bigint, shared binary, holders binary",
        )
        cogrouped = packs.groupBy("pack").cogroup(totals.groupBy("origin"))
        # Cap the Arrow batch size so that a worker holds only a few packs in memory at a time.
        batch_config = {"spark.sql.execution.arrow.maxBytesPerBatch": PACK_BYTES}
        with settings(df.sparkSession, batch_config):
            return persist(cogrouped.applyInArrow(process_pack, schema))


def _unpack_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(b"".join(to_python_list(column)), np.int64)
    return (
        values,
        lengths_to_offsets(pc.binary_length(column).to_numpy()) // values.itemsize,
    )


def _count_by_range(pack: pa.Table, num_ranges: int) -> pa.Table:
    tokens, counts = np.unique(_unpack_column(pack["tokens"])[0], return_counts=True)
    ranges, sizes = np.unique((tokens >> 32) * num_ranges >> 32, return_counts=True)
    return pa.table(
        {
            "token_range": ranges,
            "origin": pa.repeat(pack["pack"][0], len(ranges)),
            "tokens": packed(tokens, lengths_to_offsets(sizes)),
            "counts": packed(counts, lengths_to_offsets(sizes)),
        }
    )


def _sum_counts(counts: pa.Table) -> pa.Table:
    pack_tokens = TokenSets(*_unpack_column(counts["tokens"]))
    _, codes = np.unique(pack_tokens.tokens, return_inverse=True)
    doc_freqs = np.bincount(codes, _unpack_column(counts["counts"])[0]).astype(
        np.int64
    )[codes]
    shared = pack_tokens.where(doc_freqs > 1)
    totals = {
        "shared": packed(*shared),
        "holders": packed(doc_freqs[doc_freqs > 1], shared.bounds),
    }
    return pa.table({"origin": counts["origin"], **totals}).filter(shared.sizes > 0)
