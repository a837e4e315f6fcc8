"""Partition texts into blocks and tiles so that every similar pair shares at least one.

Each R-tree must fit in a single task, so a corpus needs many. When all sets use the same token
order, two similar sets must share a token in their prefixes (the prefix filter of Chaudhuri, Ganti
and Kaushik, 2006). Tokens are ordered by exact document frequency, rarest first, so boilerplate
sorts last and does not generate candidate pairs from otherwise different texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from stackwarden.llm.token_counts import map_with_doc_frequencies
from stackwarden.llm.words import TokenSets
from stackwarden.operators.joins import salted_join, with_group_totals
from stackwarden.workspace import materialize, scratch_scope

# Up to this many chunks, comparing adjacent chunks in a ring covers every pair.
MAX_FULL_RING_CHUNKS = 3

_MAX_TEXTS_PER_CHUNK = 1_000


def assign_blocks(tokens: DataFrame, percent: int, chunk_tokens: int) -> DataFrame:
    """Return block assignments `hub, node, weight, chunks, chunk` from `(node, size, token)` rows.

    Texts that share a prefix token form a block, keyed by its hub: the member with the lowest
    fraction of unique tokens. Blocks with the same hub are merged, so near duplicates are shuffled
    to a few blocks instead of one per token. Blocks are split into chunks of about `chunk_tokens`.
    """
    with scratch_scope(tokens.sparkSession) as persist_result:
        return persist_result(
            _assign_blocks_from_prefixes(
                materialize(_compute_prefixes(tokens, percent)), percent, chunk_tokens
            )
        )


def assign_packed_blocks(
    packed_sets: DataFrame, percent: int, chunk_tokens: int
) -> DataFrame:
    """Assign blocks as `assign_blocks` does, from one `(node, tokens)` row per `packed` set.

    Requires Python on the executors, but shuffles per-token rows only for prefix tokens.
    """
    with scratch_scope(packed_sets.sparkSession) as persist_result:
        return persist_result(
            _assign_blocks_from_prefixes(
                _compute_packed_prefixes(packed_sets, percent), percent, chunk_tokens
            )
        )


def build_ring_tiles(members: DataFrame) -> DataFrame:
    """Return `hub, tile, node, label`, grouping each chunk with the next chunk and the hub.

    This covers every pair in a small block and connects a large cluster of near duplicates in
    linear work. Each text is labeled with its own node id.
    """
    chunks, chunk = col("chunks"), col("chunk")
    tiles = (
        when(chunks <= 2, array(lit(0)))
        .when(col("node") == col("hub"), _all_buckets(chunks))
        .otherwise(array(chunk, (chunk + 1) % chunks))
    )
    label = col("node").alias("label")
    return members.select("hub", explode(tiles).alias("tile"), "node", label)


def build_residual_tiles(members: DataFrame, chunk_tokens: int) -> DataFrame:
    """Return `hub, tile, node, label` covering pairs in large blocks that could still add an edge.

    `members` must include each node's current component `label`. Members of a block's largest
    component by weight need not be compared with each other. All remaining (residual) members are
    compared with the whole block.
    """
    component_weights = members.groupBy("hub", "label").agg(
        F.sum("weight").alias("load")
    )
    blocks = component_weights.groupBy("hub").agg(
        F.max(struct("load", "label"))["label"].alias("main_label"),
        ceil((F.sum("load") - F.max("load")) / chunk_tokens).alias("stray_chunks"),
    )
    unresolved = salted_join(
        members, blocks.where(col("stray_chunks") > 0), "hub", "node"
    )
    chunks = col("chunks")
    residual_chunks = col("stray_chunks")
    member_tiles = transform(
        _all_buckets(residual_chunks), lambda row: row * chunks + col("chunk")
    )
    residual_tiles = transform(
        _all_buckets(chunks),
        lambda column: _hash_bucket(residual_chunks) * chunks + column,
    )
    is_residual = col("label") != col("main_label")
    tiles = when(is_residual, array_union(member_tiles, residual_tiles)).otherwise(
        member_tiles
    )
    return unresolved.select("hub", explode(tiles).alias("tile"), "node", "label")


def _assign_blocks_from_prefixes(
    prefixes: DataFrame, percent: int, chunk_tokens: int
) -> DataFrame:
    candidates = with_group_totals(
        prefixes,
        "token",
        "node",
        hub=(F.min, struct("own_share", "node")),
        least_size=(F.min, "size"),
        most_reach=(F.max, "reach"),
    )
    can_match_smallest = col("reach") >= percent * col("least_size")
    within_size_bound = col("most_reach") >= percent * col("size")
    min_weight = max(chunk_tokens // _MAX_TEXTS_PER_CHUNK, 1)
    weight = least(greatest("size", lit(min_weight)), lit(chunk_tokens))
    members = materialize(
        candidates.where(can_match_smallest & within_size_bound)
        .select(col("hub.node").alias("hub"), "node", weight.alias("weight"))
        .distinct()
    )
    blocks = with_group_totals(members, "hub", "node", load=(F.sum, "weight"))
    chunks = ceil(col("load") / chunk_tokens)
    return blocks.where(col("load") > col("weight")).select(
        "hub",
        "node",
        "weight",
        chunks.alias("chunks"),
        _hash_bucket(chunks).alias("chunk"),
    )


def _compute_prefixes(tokens: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: shared tokens that could be its first overlap with a similar set.

    The overlap is bounded by `left`, the number of tokens from that position onward, so `percent`
    times the other set's size cannot exceed `reach` (the positional filter of Xiao et al., 2008).
    """
    with_doc_freqs = with_group_totals(tokens, "token", holders=(F.sum, lit(1)))
    node_window = Window.partitionBy("node")
    freq_desc_window = node_window.orderBy(desc("holders"), desc("token"))
    ranked = with_doc_freqs.where(col("holders") > 1).withColumns(
        {
            "left": row_number().over(freq_desc_window).cast("bigint"),
            "own_share": 1 - count("*").over(node_window) / col("size"),
        }
    )
    size_bound = ((100 + percent) * col("left") - percent * col("size")).alias("reach")
    in_prefix = 100 * col("left") >= percent * col("size")
    return ranked.where(in_prefix).select(
        "token", "node", "size", "own_share", size_bound
    )


def _compute_packed_prefixes(packed_sets: DataFrame, percent: int) -> DataFrame:
    """Compute the same rows as `_compute_prefixes`, vectorized over batches of whole sets."""

    def compute_batch_prefixes(
        batch: pa.Table, sets: TokenSets, doc_freqs: np.ndarray
    ) -> list:
        is_candidate = 100 * sets.where(doc_freqs > 1).sizes >= percent * sets.sizes
        token_mask = (doc_freqs > 1) & is_candidate[sets.owners]
        shared = sets.where(token_mask)
        row_ids = shared.owners
        sorted_tokens = shared.tokens[np.lexsort((doc_freqs[token_mask], row_ids))]
        remaining = shared.bounds[row_ids + 1] - np.arange(len(row_ids))
        size = sets.sizes[row_ids]
        unique_share = 1 - shared.sizes[row_ids] / size
        size_bound = (100 + percent) * remaining - percent * size
        in_prefix = 100 * remaining >= percent * size
        columns = (
            sorted_tokens,
            batch["node"].to_numpy()[row_ids],
            size,
            unique_share,
            size_bound,
        )
        return [column[in_prefix] for column in columns]

    schema = "token bigint, node bigint, size bigint, own_share double, reach bigint"
    return map_with_doc_frequencies(packed_sets, compute_batch_prefixes, schema)


def _hash_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("hub", "node"), num_buckets)


def _all_buckets(num_buckets: Column) -> Column:
    return sequence(lit(0), num_buckets - 1)
