"""Jobs that run the operators on a data directory's `documents`, `labels` and `pages` tables."""

import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from stackwarden.llm.bpe import Tokenizer, encode_documents
from stackwarden.llm.documents import doc_id, row_key, sanitize_text
from stackwarden.llm.exact_dedup import find_exact_duplicates
from stackwarden.llm.html_extraction import extract_main_text
from stackwarden.llm.jaccard import Similarity, find_near_duplicates
from stackwarden.llm.mixing import Mixture, compute_sampling_decisions
from stackwarden.llm.near_copies import DEFAULT_SIMILARITY, cluster_near_duplicates
from stackwarden.llm.quality import (
    THRESHOLD,
    QualityModel,
    score_quality,
    train_quality_model,
)
from stackwarden.llm.secret_scan import learn_secret_formats, scan_secrets
from stackwarden.llm.sharding import assign_shards
from stackwarden.llm.simhash import as_hex, cluster_fingerprints, compute_fingerprints
from stackwarden.llm.url_filter import Rule, classify_urls
from stackwarden.operators.joins import lookup
from stackwarden.plans.common import Job

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
HELD_OUT_FOLDS = 5
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir` with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a boolean column marking documents held out from training for evaluation."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0, lit(False)
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labeled documents, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out())
    return train_quality_model(read_corpus_table(spark, data_dir), labels)


def load_tokenizer(rank_file: str | None = None) -> Tokenizer:
    """Load a tokenizer from `rank_file`, defaulting to the multilingual one in `TOKENIZER_DIR`."""
    if not rank_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a rank file, or set TOKENIZER_DIR to the folder of {RANK_FILE}."
        )
    return Tokenizer.from_rank_file(
        rank_file or f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )


def document_fingerprints(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: int = DEFAULT_SIMILARITY.percent,
    radius: int | None = None,
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster.

    If `radius` is set, cluster by Hamming distance between fingerprints instead of text similarity.
    """
    docs = read_corpus_table(spark, data_dir)
    if radius is None:
        fingerprints = compute_fingerprints(
            docs.select(row_key(), "text"), keys=["row_key"]
        )
        assignments = cluster_near_duplicates(
            docs, replace(DEFAULT_SIMILARITY, percent=percent)
        )
        clusters = lookup(assignments, "row_key", fingerprints)
    else:
        clusters = cluster_fingerprints(compute_fingerprints(docs), radius=radius)
    fingerprint = as_hex("fingerprint").alias("fingerprint")
    return clusters.select("doc_id", fingerprint, "class_id", "n_links")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    verdicts = find_exact_duplicates(read_corpus_table(spark, data_dir))
    return verdicts.withColumnRenamed("digest", "text_sha256").drop("row_key")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans and counts of secrets in each document without exposing their values."""
    docs = read_corpus_table(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    pattern_kinds = ("assign", "access", "hex")
    return scan_secrets(docs, learn_secret_formats(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("inferred")).cast("bigint").alias("n_inferred"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "path",
        "by_consensus",
    )


def token_checksums(
    spark: SparkSession, data_dir: str, *, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    encoded = encode_documents(docs, load_tokenizer(rank_file), checksums=True)
    return encoded.drop("token_ids", "token_offsets")


def mixture_sample(
    spark: SparkSession, data_dir: str, *, budget: float = Mixture.budget, seed: int = 0
) -> DataFrame:
    """Compute sampling decisions that rebalance the corpus by source, language and topic."""
    return compute_sampling_decisions(
        read_corpus_table(spark, data_dir), Mixture(budget=budget, seed=seed)
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and slot, and report its record size and checksum.

    A record is an 8-byte id plus the text. `law` is the balancing strategy, here row count.
    `grown_shard` is a row's stable assignment after adding one shard. It is always null because
    adding a shard shifts every boundary.
    """
    record_columns = [
        doc_id(),
        (octet_length(sanitize_text()).cast("bigint") + 8).alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        lit("rows").alias("law"),
    ]
    assignments = assign_shards(
        read_corpus_table(spark, data_dir), shards, seed=seed, carry=record_columns
    )
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, percent: int = Similarity.percent
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    docs = read_corpus_table(spark, data_dir)
    return find_near_duplicates(docs, Similarity(percent=percent)).drop("row_key")


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Train the quality classifier and score every document, marking the held-out ones."""
    docs = read_corpus_table(spark, data_dir)
    scores = score_quality(docs, fit_quality_model(spark, data_dir), threshold)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: Sequence[str] = URL_RULES
) -> DataFrame:
    """Allow or block each page by its longest matching URL rule. Unmatched pages are allowed."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), list(map(Rule.parse, rules))
    )


JOBS = {
    job_fn.__name__: Job(job_fn, required=())
    for job_fn in (
        document_fingerprints,
        exact_duplicate_groups,
        mixture_sample,
        near_duplicate_groups,
        page_texts,
        quality_scores,
        secret_findings,
        shard_manifest,
        token_checksums,
        url_verdicts,
    )
}
