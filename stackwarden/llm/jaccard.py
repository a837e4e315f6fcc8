"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Deduplicate identical texts, then prune those with too many unique shingles to reach the
   similarity threshold. This eliminates most of a corpus.
2. Partition the remaining candidates into tiles of bounded size (`jaccard_blocks`).
3. Self-join each tile using an R-tree of count vectors (`count_tree`).
4. Compute connected components. Search large blocks again if they still span several components.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, sha2, struct, unhex, zeroifnull

from stackwarden.llm.batches import map_slices
from stackwarden.llm.count_tree import find_all_edges, find_spanning_edges
from stackwarden.llm.documents import (
    filter_by_verdicts,
    build_bloom_filter,
    row_key,
    serial,
    apply_bloom_filter,
    sanitize_text,
    deduplicate_by_row_key,
)
from stackwarden.llm.jaccard_blocks import (
    MAX_FULL_RING_CHUNKS,
    assign_packed_blocks,
    build_ring_tiles,
    build_residual_tiles,
)
from stackwarden.llm.token_counts import map_with_doc_frequencies, packed
from stackwarden.llm.words import TokenSets, shingle_sets
from stackwarden.operators.graphs import connected_components
from stackwarden.operators.joins import salted_join, skew_join, with_group_totals
from stackwarden.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class Similarity:
    """Texts match if their `width`-word shingles have a Jaccard similarity of at least `percent`.

    `chunk_tokens` controls task size (two chunks per task) and does not affect the result.
    """

    width: int = 5
    percent: int = 80
    chunk_tokens: int = 250_000

    def __post_init__(self) -> None:
        if min(self.width, self.chunk_tokens) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Width and chunk size must be positive, and percent in (0, 100]."
            )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id, n_shingles, component_id, kept, row_key` per row.

    Text is split on ASCII whitespace and A-Z are lowercased. A text with fewer than `width` words
    forms one shingle; a text with no words has no shingles or matches. `component_id` is the
    smallest id in the row's connected component, and `kept` flags the row with that id. Null ids
    sort last. Rows with the same id and text get the same result.

    Null text is treated as empty, and long text is never truncated. Extra columns are ignored, and
    empty input returns no rows.
    """
    rows = _add_key_and_digest(docs)
    shingle_stats = materialize(
        _compute_shingle_stats(rows, similarity).select("*", serial())
    )
    with scratch_scope(docs.sparkSession) as persist_result:
        texts = _deduplicate_texts(shingle_stats)
        candidates = _attach_text(_filter_candidates(texts), rows)
        members = candidates.select("node", "digest", "first").join(
            _find_components(candidates, similarity), "node"
        )
        clustered = with_group_totals(
            materialize(members), "label", "node", least=(F.min, "first")
        )
        canonical_keys = persist_result(
            texts.join(clustered.select("digest", "least"), "digest", "left").select(
                "digest", coalesce("least", "first")["row_key"].alias("leader")
            )
        )

    canonical_key = coalesce("leader", "row_key")
    return salted_join(
        shingle_stats, canonical_keys, "digest", "serial", "left"
    ).select(
        "row_key.doc_id",
        col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row per component from `find_near_duplicates`."""
    with scratch_scope(docs.sparkSession) as persist_result:
        verdicts = persist_result(
            find_near_duplicates(docs, similarity).select("row_key", "kept")
        )
    return filter_by_verdicts(docs, verdicts)


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one `doc_id, other_id, jaccard` row per matching pair of distinct texts.

    Identical texts are represented by their smallest id, and `doc_id` is the smaller id of the
    pair (nulls last). A cluster of n near duplicates produces about n * n / 2 pairs;
    `find_near_duplicates` clusters them without enumerating every pair.
    """
    rows = _add_key_and_digest(docs)
    with scratch_scope(docs.sparkSession) as persist_result:
        texts = _deduplicate_texts(_compute_shingle_stats(rows, similarity))
        candidates = _attach_text(_filter_candidates(texts), rows)
        return persist_result(_find_edges(candidates, similarity).drop("node", "other"))


def count_similar_documents(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Count the other rows that each row matches, returning `doc_id, text_id, n_links`.

    `text_id` is the id that represents the row's text in `find_similar_pairs`. Identical texts and
    duplicate rows are counted without generating pairs; near duplicates have the same quadratic
    cost as in that function. Null or empty text has no matches and uses its own id as `text_id`.
    Extra columns are ignored, and empty input returns no rows.
    """
    rows = _add_key_and_digest(docs)
    shingle_stats = materialize(
        _compute_shingle_stats(rows, similarity).select("*", serial())
    )
    with scratch_scope(docs.sparkSession) as persist_result:
        texts = _deduplicate_texts(shingle_stats)
        candidates = _attach_text(_filter_candidates(texts), rows)
        nodes = materialize(
            candidates.select("node", "digest").join(texts.drop("first"), "digest")
        )
        edges = materialize(_find_edges(candidates, similarity).select("node", "other"))
        symmetric_edges = edges.union(edges.select("other", "node"))
        copy_counts = nodes.select(col("node").alias("other"), "copies")
        neighbor_counts = (
            salted_join(symmetric_edges, copy_counts, "other", "node")
            .groupBy("node")
            .agg(F.sum("copies").alias("nearby"))
            .join(nodes.select("node", "digest"), "node")
        )
        match_counts = persist_result(
            texts.join(neighbor_counts, "digest", "left").select(
                "digest",
                col("first.row_key").alias("stand_in"),
                (col("copies") - 1 + zeroifnull("nearby")).alias("n_links"),
            )
        )
    return salted_join(shingle_stats, match_counts, "digest", "serial", "left").select(
        "row_key.doc_id",
        coalesce("stand_in", "row_key")["doc_id"].alias("text_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def _add_key_and_digest(docs: DataFrame) -> DataFrame:
    text = sanitize_text()
    return docs.select(row_key(), unhex(sha2(text, 256)).alias("digest"), text)


def _deduplicate_texts(shingle_stats: DataFrame) -> DataFrame:
    """Return `digest, size, holders, first, copies` for each distinct text that has words."""
    sort_key = struct(col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    non_empty = shingle_stats.where(col("size") > 0)
    first = F.min(sort_key).alias("first")
    copies = count("*").alias("copies")
    return materialize(
        non_empty.groupBy("digest", "size", "holders").agg(first, copies)
    )


def _compute_shingle_stats(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute `row_key, digest, size, holders` in a single pass over the texts.

    If a match can omit at most k of a row's shingles, `holders` is an upper bound on the document
    frequency of its k + 1 rarest shingles, or null if no bound is known. Any subset of shingles
    gives a valid bound, so frequencies are counted only for a sample of the hash range. The sampled
    fraction is two thirds larger than the fraction that a match can omit.
    """
    max_missing_percent = 100 - similarity.percent
    sample_percent = max_missing_percent * 5 // 3 + 1

    def sample_shingles(batch: pa.RecordBatch) -> list:
        shingles = shingle_sets(batch["text"], similarity.width)
        sample = shingles.where(shingles.tokens % 100 < sample_percent)
        return [batch["row_key"], batch["digest"], shingles.sizes, packed(*sample)]

    def compute_freq_bound(
        batch: pa.Table, sample: TokenSets, doc_freqs: np.ndarray
    ) -> list:
        max_missing = batch["size"].to_numpy() * max_missing_percent // 100
        offsets = sample.owners * doc_freqs.max(initial=0)
        sorted_freqs = np.sort(offsets + doc_freqs) - offsets
        indices = pa.array(
            sample.bounds[:-1] + max_missing, mask=max_missing >= sample.sizes
        )
        return [
            batch["row_key"],
            batch["digest"],
            batch["size"],
            pa.array(sorted_freqs).take(indices),
        ]

    base_schema = (
        "row_key struct<doc_id: bigint, text_hash: bigint>, digest binary, size bigint"
    )
    sampled = map_slices(rows, "text", sample_shingles, f"{base_schema}, tokens binary")
    return map_with_doc_frequencies(
        sampled, compute_freq_bound, f"{base_schema}, holders bigint"
    )


def _filter_candidates(texts: DataFrame) -> DataFrame:
    """Drop texts known to have too many unique shingles to reach the similarity threshold."""
    is_candidate = col("holders").isNull() | (col("holders") > col("copies"))
    return materialize(texts.where(is_candidate).select("digest", "first"))


def _attach_text(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Attach each text and a node id, joining on its first row to avoid skew from duplicates."""
    keys = texts.withColumn("row_key", col("first.row_key"))
    matched = deduplicate_by_row_key(
        apply_bloom_filter(rows.drop("digest"), build_bloom_filter(keys))
    ).join(keys, "row_key")
    return materialize(
        matched.select(serial().alias("node"), "digest", "first", "text")
    )


def _build_blocks(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    def pack_shingles(batch: pa.RecordBatch) -> list:
        return [batch["node"], packed(*shingle_sets(batch["text"], similarity.width))]

    packed_sets = map_slices(
        candidates.select("node", "text"),
        "text",
        pack_shingles,
        "node bigint, tokens binary",
    )
    return assign_packed_blocks(
        packed_sets, similarity.percent, similarity.chunk_tokens
    )


def _find_edges(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one `node, other, doc_id, other_id, jaccard` row per matching pair."""

    def self_join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("doc_id", "ascending"), ("node", "ascending")])
        shingles = shingle_sets(tile["text"].combine_chunks(), similarity.width)
        *endpoints, jaccard = find_all_edges(shingles, similarity.percent)
        columns = [
            tile[name].take(indices)
            for name in ("node", "doc_id")
            for indices in endpoints
        ]
        return pa.table(
            [*columns, jaccard], ["node", "other", "doc_id", "other_id", "jaccard"]
        )

    members = _build_blocks(candidates, similarity).withColumn("label", col("node"))
    texts = candidates.select("node", "first.row_key.doc_id", "text")
    tile_texts = skew_join(
        build_residual_tiles(members, similarity.chunk_tokens), texts, "node"
    )
    schema = "node bigint, other bigint, doc_id bigint, other_id bigint, jaccard double"
    return (
        tile_texts.groupBy("hub", "tile")
        .applyInArrow(self_join_tile, schema)
        .distinct()
    )


def _find_components(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `node, label` for texts with a match, where `label` is the connected component."""
    texts = candidates.select("node", "text")
    members = _build_blocks(candidates, similarity)
    labels = _label_components(
        _search_tiles(build_ring_tiles(members), texts, similarity)
    )

    large_blocks = members.where(col("chunks") > MAX_FULL_RING_CHUNKS)
    if large_blocks.isEmpty():
        return labels
    labeled = large_blocks.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    tiles = materialize(
        build_residual_tiles(materialize(labeled), similarity.chunk_tokens)
    )
    residual_edges = materialize(_search_tiles(tiles, texts, similarity))
    return (
        labels
        if residual_edges.isEmpty()
        else _label_components(residual_edges.union(labels))
    )


def _search_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return spanning edges `(node, neighbor)` between the component labels in each tile."""

    def search_tile(tile: pa.Table) -> pa.Table:
        # Spanning edges depend on row order, so sort to keep task retries deterministic.
        tile = tile.sort_by("node")
        shingles = shingle_sets(tile["text"].combine_chunks(), similarity.width)
        edges = find_spanning_edges(
            shingles, tile["label"].to_numpy(), similarity.percent
        )
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
        return pa.table({"node": endpoints[:, 0], "neighbor": endpoints[:, 1]})

    tile_texts = skew_join(tiles, texts, "node")
    return tile_texts.groupBy("hub", "tile").applyInArrow(
        search_tile, "node bigint, neighbor bigint"
    )


def _label_components(edges: DataFrame) -> DataFrame:
    clusters = connected_components(edges)
    return materialize(clusters.select("node", col("cluster_id").alias("label")))
