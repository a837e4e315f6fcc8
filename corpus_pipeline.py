"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage consumes the full output of the previous one. All but the last return input rows
unchanged, with all columns. Null text is treated as empty, rows with a null id are processed
normally, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from stackwarden.llm.bpe import encode_documents
from stackwarden.llm.exact_dedup import drop_exact_duplicates
from stackwarden.llm.jaccard import drop_near_duplicates
from stackwarden.llm.jobs import fit_quality_model, load_tokenizer, read_corpus_table
from stackwarden.llm.mixing import sample_mixture
from stackwarden.llm.quality import drop_low_quality
from stackwarden.workspace import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labels in `sf_dir`. Duplicates get the same result."""
    return drop_low_quality(docs, fit_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the highest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to rebalance source, language and topic. Nulls are grouped with the rare values."""
    return sample_mixture(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token ids, and checksums of the token ids and decoded text."""
    return encode_documents(docs, load_tokenizer(), checksums=True).drop(
        "token_offsets"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, staging results as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
