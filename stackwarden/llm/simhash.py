"""SimHash fingerprinting and Hamming distance search, using only built-in Spark functions.

Fingerprinting follows Charikar ("Similarity estimation techniques from rounding algorithms",
2002), and the search follows Manku, Jain and Das Sarma ("Detecting near-duplicates for web
crawling", 2007).
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    get,
    greatest,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stackwarden.llm.documents import serial, sanitize_text
from stackwarden.operators.graphs import connected_components
from stackwarden.operators.joins import salted_join, with_group_totals
from stackwarden.workspace import materialize, scratch_scope

FINGERPRINT_BITS = 64
HAMMING_RADIUS = 3
KEY_BLOCKS = 3
TILE_SIZE = 1_000

# A task reads fewer than 2^31 terms, so each half of a long can hold the count for one bit.
_HALF_BITS = FINGERPRINT_BITS // 2
_LOW_BIT_OF_HALVES = 1 << _HALF_BITS | 1


def compute_fingerprints(
    docs: DataFrame, *, width: int = 5, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keys` and a 64-bit `fingerprint` for every row.

    Terms are shingles of `width` lowercase words, or all words of a shorter text. A term that
    occurs n times has weight 1 + floor(log2 n), so that one repeated phrase cannot dominate.
    It adds its weight to the bits set in its hash and subtracts it from the others, and bits with
    a positive total are set. A text without words gets 0. Null and duplicate keys are passed
    through. Counts are aggregated map-side, and those of duplicate rows never merge across tasks.

    Null texts are treated as empty and long texts are not truncated. Other columns are ignored,
    and empty input returns no rows.
    """
    text = sanitize_text()
    tokenized = docs.select(
        struct(*keys).alias("keys"),
        xxhash64(text).alias("text_hash"),
        lowercase_words(text).alias("words"),
    )
    hashed = tokenized.withColumn("terms", sort_array(term_hashes(col("words"), width)))
    flat_keys = {f"key_{i}": col("keys")[key] for i, key in enumerate(keys)}
    weighted = hashed.withColumns(flat_keys).select(
        *flat_keys,
        col("text_hash").bitwiseXOR(spark_partition_id()).alias("text_in_task"),
        _log_weighted_terms(col("terms")).alias("votes"),
    )
    exploded = weighted.select(
        *flat_keys, "text_in_task", posexplode_outer("votes").alias("at", "vote")
    )

    bit_pairs = [
        shiftright("vote", bit).bitwiseAND(_LOW_BIT_OF_HALVES)
        for bit in range(_HALF_BITS)
    ]
    bit_counts = exploded.groupBy(*flat_keys, "text_in_task").agg(
        count_if(zeroifnull("at") == 0).cast("int").alias("repeats"),
        count("vote").alias("turnout"),
        *(
            F.sum(bit_pair).alias(f"ayes_{bit}")
            for bit, bit_pair in enumerate(bit_pairs)
        ),
    )
    fingerprint = reduce(Column.bitwiseOR, map(_majority_bit, range(FINGERPRINT_BITS)))
    per_row = explode(array_repeat(fingerprint, col("repeats")))
    return bit_counts.select(*flat_keys, per_row).toDF(*keys, "fingerprint")


def hamming_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of equal bits: 1 for equal fingerprints, about 0.5 for unrelated texts."""
    left, right = (col(c) if isinstance(c, str) else c for c in (left, right))
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return format_string("%016x", fingerprint)


def find_similar_fingerprints(
    fingerprints: DataFrame,
    *,
    radius: int = HAMMING_RADIUS,
    key_blocks: int = KEY_BLOCKS,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return `fingerprint, other, distance` once per pair of distinct values within `radius` bits.

    The bits are split into `radius + key_blocks` blocks, so such a pair agrees on at least
    `key_blocks` of them. Each combination of that many blocks is the prefix of one table, and only
    values with the same prefix are compared. Increase `key_blocks` beyond a few billion values. A
    skewed bucket is compared across many tasks, in tiles of about `tile_side` values per side.
    """
    masks = _prefix_masks(radius, key_blocks)
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", posexplode(array(*masks)).alias("table", "front"))
        .withColumn("front", col("front").bitwiseAND(col("fingerprint")))
    )
    with_sizes = with_group_totals(
        entries, ["table", "front"], "fingerprint", size=(F.sum, lit(1))
    )
    candidates = materialize(with_sizes.where(col("size") > 1))

    tiles_per_side = ceil(col("size") / tile_side)
    salt = pmod(F.hash("fingerprint"), tiles_per_side)
    all_salts = explode(sequence(lit(0), tiles_per_side - 1))
    left = candidates.select(
        "table", "front", salt.alias("row"), all_salts.alias("column"), "fingerprint"
    )
    right = candidates.select(
        "table", "front", all_salts.alias("row"), salt.alias("column"), "fingerprint"
    ).withColumnRenamed("fingerprint", "other")

    diff_bits = col("fingerprint").bitwiseXOR(col("other"))
    distance = bit_count(diff_bits)
    first_table = coalesce(
        *(
            when(diff_bits.bitwiseAND(mask) == 0, table)
            for table, mask in enumerate(masks)
        )
    )
    return (
        left.join(right, ["table", "front", "row", "column"])
        .where((distance <= radius) & (col("fingerprint") < col("other")))
        .where(col("table") == first_table)
        .select("fingerprint", "other", distance.alias("distance"))
    )


def cluster_fingerprints(
    fingerprints: DataFrame, *, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return `doc_id, fingerprint, class_id, n_links` for every row from `compute_fingerprints`.

    Documents are linked if their fingerprints differ in at most `radius` bits. `n_links` counts a
    row's links, and `class_id` is the minimum id in its connected component (null only if all those
    ids are null). Equal fingerprints are aggregated rather than compared pairwise. This needs no
    texts, but a small radius finds little more than exact duplicates;
    `near_copies.cluster_near_duplicates` finds all texts that meet a similarity threshold.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint", serial()))
    with scratch_scope(fingerprints.sparkSession) as persist:
        fingerprint_stats = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), count("*").alias("copies")
            )
        )
        pairs = materialize(
            find_similar_fingerprints(fingerprint_stats, radius=radius).drop("distance")
        )
        symmetric_pairs = pairs.union(pairs.select("other", "fingerprint"))
        other_counts = fingerprint_stats.select(
            col("fingerprint").alias("other"), "copies"
        )
        neighbor_counts = (
            salted_join(symmetric_pairs, other_counts, "other", "fingerprint")
            .groupBy("fingerprint")
            .agg(F.sum("copies").alias("nearby"))
        )
        components = connected_components(pairs.toDF("node", "neighbor"))
        linked = fingerprint_stats.join(neighbor_counts, "fingerprint").join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
        clusters = with_group_totals(
            materialize(linked),
            "cluster_id",
            "fingerprint",
            class_id=(F.min, "first_id"),
        ).select("fingerprint", "class_id", "nearby")
        assignments = fingerprint_stats.join(clusters, "fingerprint", "left").select(
            "fingerprint",
            coalesce("class_id", "first_id").alias("class_id"),
            (col("copies") - 1 + zeroifnull("nearby")).alias("n_links"),
        )
        result = salted_join(
            fingerprints, persist(assignments), "fingerprint", "serial", "left"
        )
        return result.select("doc_id", "fingerprint", "class_id", "n_links")


def lowercase_words(text: Column) -> Column:
    """Lowercase a text and split it into words on whitespace."""
    return array_remove(split(lower(text), r"\s+"), "")


def term_hashes(words: Column, width: int) -> Column:
    """Hash every shingle of `width` consecutive words.

    `get` returns null past the last word and `xxhash64` skips nulls, which handles short texts.
    """
    return transform(
        F.slice(words, 1, greatest(size(words) - width + 1, lit(1))),
        lambda word, i: xxhash64(
            word, *(get(words, i + offset) for offset in range(1, width))
        ),
    )


def _log_weighted_terms(terms: Column) -> Column:
    """Log-weight sorted terms by keeping the 1st, 2nd, 4th, 8th, ... occurrence of each."""

    def is_power_of_two_occurrence(term: Column, index: Column) -> Column:
        def equals_lag(offset: int) -> Column:
            return term.eqNullSafe(get(terms, index - offset))

        powers = (2**exponent for exponent in range(_HALF_BITS - 1))
        return coalesce(
            *(when(~equals_lag(power), equals_lag(power - 1)) for power in powers)
        )

    return F.filter(terms, is_power_of_two_occurrence)


def _majority_bit(bit: int) -> Column:
    half, pair_index = divmod(bit, _HALF_BITS)
    num_ones = shiftright(f"ayes_{pair_index}", half * _HALF_BITS).bitwiseAND(
        2**_HALF_BITS - 1
    )
    num_zeros = col("turnout") - num_ones
    return when(num_ones > num_zeros, _as_long(1 << bit)).otherwise(0)


def _prefix_masks(radius: int, key_blocks: int) -> list[Column]:
    """Return one bitmask per table, selecting the blocks that form its prefix."""
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"{FINGERPRINT_BITS} bits cannot be cut for radius {radius} and {key_blocks} blocks."
        )
    bounds = [FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)]
    masks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    return [_as_long(sum(key_masks)) for key_masks in combinations(masks, key_blocks)]


def _as_long(bits: int) -> Column:
    return lit(
        bits - 2**FINGERPRINT_BITS if bits >= 2 ** (FINGERPRINT_BITS - 1) else bits
    ).cast("bigint")
