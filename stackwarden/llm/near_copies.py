"""Exact near-duplicate clustering over SimHash's shingles, using only built-in Spark functions.

Texts with a Jaccard similarity of 0.8 have fingerprints about 10 bits apart, and some twice that.
No Hamming radius covers them all, and a wide one compares a large share of all pairs. Candidates
are therefore generated by blocking on the terms themselves (`jaccard_blocks`) and then verified.

No step introduces false negatives. Terms are compared by their 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from stackwarden.llm.documents import (
    build_bloom_filter,
    row_key,
    serial,
    apply_bloom_filter,
    sanitize_text,
    deduplicate_by_row_key,
)
from stackwarden.llm.jaccard import Similarity
from stackwarden.llm.jaccard_blocks import assign_blocks
from stackwarden.llm.simhash import lowercase_words, term_hashes
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.graphs import connected_components
from stackwarden.operators.joins import salted_join, skew_join, with_group_totals
from stackwarden.workspace import materialize, scratch_scope

# A text is compared with a whole chunk at once, so small chunks spread a skewed block evenly.
DEFAULT_SIMILARITY = Similarity(chunk_tokens=10_000)

# Terms are counted in this many passes to limit the shuffle data on disk at any one time.
_COUNTING_PASSES = 2


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id, class_id, n_links, row_key` for every row.

    Documents are linked if the Jaccard similarity of their term sets is at least `percent`.
    `n_links` counts a row's links, and `class_id` is the minimum id in its connected component
    (null only if all those ids are null). Texts with identical words, or with none, are linked by
    aggregation rather than pairwise comparison. A group of n near-duplicates takes about n * n
    comparisons, which are distributed across many tasks.

    Null texts are treated as empty and long texts are not truncated. Other columns are ignored,
    and empty input returns no rows.
    """
    with scratch_scope(docs.sparkSession) as persist:
        row_digests, digest_stats = _compute_digest_stats(docs, similarity)
        term_sets = _candidate_term_sets(docs, digest_stats, similarity)
        linked = term_sets.select("node", "digest", "first_id").join(
            _cluster_candidates(term_sets, similarity), "node"
        )
        clusters = with_group_totals(
            materialize(linked), "cluster_id", "node", class_id=(F.min, "first_id")
        ).select("digest", "class_id", "nearby")
        assignments = digest_stats.join(clusters, "digest", "left").select(
            "digest",
            coalesce("class_id", "first_id").alias("class_id"),
            (col("copies") - 1 + zeroifnull("nearby")).alias("n_links"),
        )
        result = salted_join(
            row_digests, materialize(assignments), "digest", "serial", "left"
        )
        return persist(
            result.select("row_key.doc_id", "class_id", "n_links", "row_key")
        )


def _with_terms(df: DataFrame, width: int) -> DataFrame:
    tokenized = df.withColumn("words", lowercase_words(col("text")))
    return tokenized.withColumn(
        "terms", array_distinct(term_hashes(col("words"), width))
    )


def _compute_digest_stats(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return row digests and per-digest stats, where `own` is a lower bound on exclusive terms.

    A text with too many exclusive terms to reach the threshold can be pruned, so it is enough to
    count part of the hash range: two thirds more than the exclusive share the threshold allows.
    """
    sample_percent = (100 - similarity.percent) * 5 // 3 + 1
    digest_hash = xxhash64("digest").alias("holder")
    with scratch_scope(docs.sparkSession) as persist:
        row_digests = materialize(
            _with_terms(
                docs.select(row_key(), sanitize_text()), similarity.width
            ).select(
                "row_key",
                unhex(sha2(array_join("words", " "), 256)).alias("digest"),
                F.size("terms").cast("bigint").alias("size"),
                F.filter("terms", lambda term: pmod(term, 100) < sample_percent).alias(
                    "terms"
                ),
            )
        )
        postings = row_digests.select(digest_hash, explode("terms").alias("term"))
        pass_id = pmod(F.hash("term"), _COUNTING_PASSES)
        partial_counts = [
            materialize(_count_exclusive_terms(postings.where(pass_id == n)))
            for n in range(_COUNTING_PASSES)
        ]
        exclusive_counts = (
            union_by_name(partial_counts)
            .groupBy("holder")
            .agg(F.sum("own").alias("own"))
        )
        digest_stats = row_digests.groupBy("digest", "size").agg(
            F.min("row_key").alias("row_key"),
            F.min("row_key.doc_id").alias("first_id"),
            count("*").alias("copies"),
        )
        return (
            persist(row_digests.select("row_key", "digest", serial())),
            persist(
                digest_stats.select("*", digest_hash)
                .join(exclusive_counts, "holder", "left")
                .drop("holder")
            ),
        )


def _count_exclusive_terms(postings: DataFrame) -> DataFrame:
    return (
        postings.groupBy("term")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("last_holder"))
        .where(col("holder") == col("last_holder"))
        .groupBy("holder")
        .agg(count("*").alias("own"))
    )


def _candidate_term_sets(
    docs: DataFrame, digest_stats: DataFrame, similarity: Similarity
) -> DataFrame:
    """Assign a node id to each candidate text and load its terms from one representative row."""
    size = col("size")
    is_candidate = 100 * (size - zeroifnull("own")) >= similarity.percent * size
    candidates = materialize(digest_stats.where((size > 0) & is_candidate))
    prefiltered = apply_bloom_filter(
        docs.select(row_key(), sanitize_text()), build_bloom_filter(candidates)
    )
    candidate_docs = deduplicate_by_row_key(
        skew_join(prefiltered, candidates, "row_key")
    )
    return materialize(
        _with_terms(candidate_docs, similarity.width).select(
            serial().alias("node"), "digest", "first_id", "copies", "size", "terms"
        )
    )


def _cluster_candidates(term_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `node, cluster_id` and the number of similar rows (`nearby`) for each linked text.

    A large cluster has too many edges to materialize. The first pass counts them and labels each
    text with the minimum node id among itself and its neighbors. The second emits only edges
    between different labels, so it loads no terms for a block whose texts all share one label.
    """
    tokens = term_sets.select("node", "size", explode("terms").alias("token"))
    blocks = assign_blocks(tokens, similarity.percent, similarity.chunk_tokens)
    members = materialize(
        blocks.withColumn("hubs", collect_list("hub").over(Window.partitionBy("node")))
    )

    first_pass = _matches(
        members.withColumn("label", col("node")), term_sets, similarity.percent
    )
    match_count = aggregate(
        "matches.copies", lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    labels = materialize(
        first_pass.select(
            "node",
            match_count.alias("nearby"),
            array_min("matches.label").alias("least"),
        )
        .groupBy("node")
        .agg(
            F.sum("nearby").alias("nearby"),
            F.min(least("node", "least")).alias("label"),
        )
        .where(col("nearby") > 0)
    )
    labeled = members.join(labels.drop("nearby"), "node")
    label_ranges = with_group_totals(
        labeled, "hub", "node", low=(F.min, "label"), high=(F.max, "label")
    )
    mixed_blocks = materialize(
        label_ranges.where(col("low") < col("high")).drop("low", "high")
    )
    second_pass = _matches(mixed_blocks, term_sets, similarity.percent)
    cross_label_edges = second_pass.select(
        "label", explode(array_distinct("matches.label"))
    )
    edges = labels.select("node", col("label").alias("neighbor")).union(
        cross_label_edges
    )
    return labels.join(connected_components(edges), "node").select(
        "node", "cluster_id", "nearby"
    )


def _matches(members: DataFrame, term_sets: DataFrame, percent: int) -> DataFrame:
    """Return `node, label, matches`: similar texts with other labels, one row per compared chunk.

    Each pair of chunks is compared both ways in one tile, so its terms are shuffled only once.
    Two texts that share several blocks are compared only in the first of them.
    """
    size = col("size")

    def is_match(other: Column) -> Column:
        overlap = F.size(array_intersect("terms", other["terms"])).cast("bigint")
        return (
            (other["chunk"] == col("facing"))
            & (other["label"] != col("label"))
            & (
                100 * least(size, other["size"])
                >= percent * greatest(size, other["size"])
            )
            & (array_min(array_intersect("hubs", other["hubs"])) == col("hub"))
            & (100 * overlap >= percent * (size + other["size"] - overlap))
        )

    text_struct = struct(
        "node", "chunk", "facing", "label", "copies", "size", "hubs", "terms"
    )
    tiles = (
        members.join(term_sets.select("node", "copies", "size", "terms"), "node")
        .withColumn("facing", explode(sequence(lit(0), col("chunks") - 1)))
        .groupBy("hub", least("chunk", "facing"), greatest("chunk", "facing"))
        .agg(collect_list(text_struct).alias("texts"))
    )
    return tiles.select("hub", "texts", inline("texts")).select(
        "node", "label", F.filter("texts", is_match).alias("matches")
    )
