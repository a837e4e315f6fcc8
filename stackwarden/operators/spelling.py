"""An exact similarity join for strings at Levenshtein distance 1."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    col,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    right,
    sha1,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from stackwarden.operators.joins import semi_join, skew_join
from stackwarden.workspace import materialize


def one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return all pairs of strings that differ by one inserted, deleted or substituted code point.

    Values in `column` must be unique. Each input column is returned twice, with suffix `_a` for the
    string that sorts first and `_b` for the other.

    A matching pair shares the prefix before the edit and the suffix after it. Each string therefore
    gets a blocking key per character and per insertion point, hashed from the surrounding prefix
    and suffix. Strings that share a key form a pair, so the join's work is proportional to its
    output, and it shuffles only hashes.
    """
    text = col(column)
    candidates = materialize(
        _filter_shared_prefix_or_suffix(df.withColumn("id", unhex(sha1(text))), text)
    )
    blocking_keys = _edit_blocking_keys(candidates, text)
    # Size estimates ignore the explode, so force a sort-merge join to avoid an oversized broadcast.
    pairs = (
        blocking_keys.toDF("key", "id_a", "cut")
        .join(blocking_keys.toDF("key", "id_b", "cut").hint("merge"), ["key", "cut"])
        .where(col("id_a") < col("id_b"))
        .groupBy("id_a", "id_b")
        .agg(F.min("cut").alias("cut"))
    )
    records = candidates.select("id", struct(column, *df.drop(column).columns))
    for side in ("a", "b"):
        pairs = skew_join(pairs, records.toDF(f"id_{side}", side), f"id_{side}")
    verified_pairs = pairs.where(
        _differ_only_at(col("a")[column], col("b")[column], col("cut"))
    )
    sides = {"a": least("a", "b"), "b": greatest("a", "b")}
    return verified_pairs.select(
        *(
            sides[side][name].alias(f"{name}_{side}")
            for side in sides
            for name in df.columns
        )
    )


def _edit_blocking_keys(df: DataFrame, text: Column) -> DataFrame:
    """Return `key, id, cut`, using cumulative hashes to process a string of any length in one pass.

    Characters before the edit position `cut` are hashed with their offset from the start of the
    string, and the rest with their offset from the end.
    """
    chars = array_append(regexp_extract_all(text, lit("(?s)."), 0), lit(None))
    exploded = (
        df.repartition("id")
        .select("id", length(text).alias("length"), chars.alias("letters"))
        .select("id", "length", posexplode_outer("letters").alias("cut", "letter"))
    )
    is_char = col("letter").isNotNull()
    edit_pos = col("cut")
    prefix_char_hash = xxhash64(edit_pos, "letter")
    suffix_char_hash = when(is_char, xxhash64(edit_pos - col("length"), "letter"))
    text_window = Window.partitionBy("id")
    prefix_window = text_window.orderBy(edit_pos).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_delta = zeroifnull(
        bit_xor(prefix_char_hash.bitwiseXOR(suffix_char_hash)).over(prefix_window)
    )
    full_suffix_hash = zeroifnull(bit_xor(suffix_char_hash).over(text_window))
    gap_hashes = exploded.withColumn("gap", full_suffix_hash.bitwiseXOR(prefix_delta))
    blocking_keys = array("gap", col("gap").bitwiseXOR(suffix_char_hash))
    return gap_hashes.select(explode(blocking_keys).alias("key"), "id", "cut").dropna()


def _differ_only_at(text_a: Column, text_b: Column, edit_pos: Column) -> Column:
    suffix_length = greatest(length(text_a), length(text_b)) - edit_pos - 1
    return (
        (edit_pos + suffix_length <= least(length(text_a), length(text_b)))
        & (left(text_a, edit_pos) == left(text_b, edit_pos))
        & (right(text_a, suffix_length) == right(text_b, suffix_length))
    )


def _filter_shared_prefix_or_suffix(df: DataFrame, text: Column) -> DataFrame:
    """Keep strings that share a prefix or suffix with another, for half the shorter one's length.

    A single edit leaves one half unchanged, so no other string can match. Pruning those strings
    avoids generating their blocking keys.
    """
    lengths = (length(text), length(text) - 1)
    affix_hashes = [
        xxhash64(
            lit(side),
            shorter_length,
            extract_affix(text, shiftright(shorter_length, 1)),
        )
        for shorter_length in lengths
        for side, extract_affix in enumerate((left, right))
    ]
    affix_keys = df.select("id", explode(array(*affix_hashes)).alias("half"))
    shared_keys = affix_keys.groupBy("half").count().where(col("count") > 1)
    return semi_join(df, skew_join(affix_keys, shared_keys, "half", "left_semi"), "id")
