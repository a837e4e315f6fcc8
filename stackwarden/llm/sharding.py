"""Stratified sharding: every shard, and every prefix of one, follows the corpus's source mix.

Each source is shuffled by a seeded hash, and its i-th row of n gets the fractional rank
(i - 1/2) / n. Sorting all rows by that rank interleaves the sources evenly, so any contiguous range
has the corpus's proportions. The shards are equal-sized ranges. Ranks are computed over range
partitions, so neither a large source nor the global ordering goes through a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, struct, xxhash64

from stackwarden.llm.documents import row_key, serial
from stackwarden.operators.joins import with_group_totals
from stackwarden.operators.ordered import number_rows
from stackwarden.workspace import materialize, scratch_scope


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    carry: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the `carry` columns, `shard` and `slot` for every row of `doc_id, text, source`.

    Shard sizes differ by at most one row, and each shard's slots are consecutive from 0. Null
    sources form their own stratum. Every row gets its own slot, even with a null or duplicate id.
    Assignments depend only on the seed, ids, texts and sources, except that rows with the same id,
    text and source may swap. The `carry` columns are the only payload that is shuffled.

    A text counts as one row whether it is null, empty or very long. Empty input returns no rows,
    and with fewer rows than shards some shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    with scratch_scope(docs.sparkSession) as persist:
        rows = materialize(
            docs.select(
                _stratum(),
                xxhash64(lit(seed), row_key()).alias("draw"),
                serial(),
                struct(*carry).alias("carried"),
            )
        )
        with_sizes = materialize(
            with_group_totals(rows, "stratum", "serial", size=(F.sum, lit(1)))
        )
        ranked = number_rows(with_sizes, ["stratum"], ["draw", "serial"], "rank")
        fractional_rank = ((col("rank") - 0.5) / col("size")).alias("fraction")
        with_fractions = materialize(
            ranked.select("stratum", fractional_rank, "carried")
        )
        interleaved = number_rows(
            with_fractions, [], ["fraction", "stratum"], "position"
        )
        return persist(
            interleaved.select("carried.*", *_shard_and_slot(rows.count(), num_shards))
        )


def write_shards(
    docs: DataFrame, num_shards: int, output_dir: str, *, seed: int = 0
) -> None:
    """Write `slot` and the full row, as the struct `document`, to a new Parquet directory.

    Each shard is a `shard=N` partition whose files hold sorted slot ranges. Assignments are
    computed on keys only. The texts are joined back at the end on a surrogate key, so heavily
    duplicated rows do not skew the join.
    """
    with scratch_scope(docs.sparkSession):
        rows = materialize(docs.select(serial(), struct("*").alias("document")))
        keyed = rows.select(
            "serial", "document.doc_id", "document.text", "document.source"
        )
        assignments = assign_shards(keyed, num_shards, seed=seed, carry=["serial"])
        sharded = rows.join(assignments, "serial").select("shard", "slot", "document")
        ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        ordered.write.partitionBy("shard").parquet(output_dir)


def _stratum() -> Column:
    """Wrap `source` in a struct so that null behaves like any other key value."""
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def _shard_and_slot(num_rows: int, num_shards: int) -> tuple[Column, Column]:
    """Map a `position` from 1 to `num_rows` to its shard and slot, in exact integer arithmetic."""
    row_index = col("position") - 1
    shard = call_function("div", row_index * num_shards, lit(max(num_rows, 1)))
    shard_start = call_function(
        "div", shard * num_rows + num_shards - 1, lit(num_shards)
    )
    return shard.cast("int").alias("shard"), (row_index - shard_start).alias("slot")
