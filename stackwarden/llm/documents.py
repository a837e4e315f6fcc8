"""Document column expressions and helpers for filtering documents by row key or verdict."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    getbit,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from stackwarden.workspace import materialize, scratch_scope

# Bloom filter size in 64-bit words. One million keys give a 6% false positive rate.
_FILTER_WORDS = 1 << 18


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def row_key() -> Column:
    """Return a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    key = struct(doc_id(), xxhash64(sanitize_text()).alias("text_hash"))
    # Match the nullable fields of stored keys. Otherwise a join adds a cast and another shuffle.
    return key.cast("struct<doc_id: bigint, text_hash: bigint>").alias("row_key")


def serial() -> Column:
    """Return a unique row id, so even duplicate rows can be identified and spread across tasks.

    A retried task may assign different ids, so materialize the rows before relying on them.
    """
    return monotonically_increasing_id().alias("serial")


def deduplicate_by_row_key(df: DataFrame) -> DataFrame:
    """Keep one arbitrary row per `row_key`, partitioned so a join on that key adds no shuffle.

    Each task deduplicates locally first, so it shuffles at most one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return df.withColumn("repeat", row_number).where(col("repeat") == 1).drop("repeat")


def filter_by_row_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `row_key` in `keys_df`.

    The texts are shuffled once. Among rows with the same id and text, an arbitrary one is kept.
    """
    deduped_df = deduplicate_by_row_key(
        docs.select(row_key(), struct("*").alias("row"))
    )
    distinct_keys_df = keys_df.select("row_key").distinct()
    return deduped_df.join(distinct_keys_df, "row_key", "left_semi").select("row.*")


def filter_by_verdicts(docs: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return the same rows as `filter_by_row_keys` for the keys marked `kept`.

    `verdicts_df` must have a verdict for every row of `docs`. Most rows are kept and unique, so
    they pass through in place and only the rest are shuffled.
    """
    keyed_df = docs.select(row_key(), struct("*").alias("row"))
    with scratch_scope(docs.sparkSession) as persist:
        is_kept = F.max("kept").alias("kept")
        row_count = count("*").alias("copies")
        keys_df = materialize(verdicts_df.groupBy("row_key").agg(is_kept, row_count))
        bloom_df = persist(
            build_bloom_filter(keys_df.where(~col("kept") | (col("copies") > 1)))
        )
        kept_keys_df = persist(
            apply_bloom_filter(keys_df.where("kept").select("row_key"), bloom_df)
        )
    passthrough_df = apply_bloom_filter(keyed_df, bloom_df, inside=False).select(
        "row.*"
    )
    return passthrough_df.union(
        filter_by_row_keys(
            apply_bloom_filter(keyed_df, bloom_df).select("row.*"), kept_keys_df
        )
    )


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a bounded-size Bloom filter over any number of `row_key`s for `apply_bloom_filter`."""
    word_index, bit_index = _bloom_filter_position()
    bitmask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    return keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )


def apply_bloom_filter(
    df: DataFrame, bloom_df: DataFrame, *, inside: bool = True
) -> DataFrame:
    """Return rows whose `row_key` may be in the Bloom filter, or the rest if `inside` is false.

    No shuffle is needed. There are no false negatives, but false positives are possible, so an
    exact join must follow.
    """
    word_index, bit_index = _bloom_filter_position()
    joined_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    return joined_df.where(getbit(zeroifnull("_bits"), bit_index) == int(inside)).drop(
        "_word", "_bits"
    )


def _bloom_filter_position() -> tuple[Column, Column]:
    key_hash = xxhash64("row_key")
    return pmod(shiftright(key_hash, 6), _FILTER_WORDS), pmod(key_hash, 64).cast("int")
