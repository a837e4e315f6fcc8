"""Exact deduplication in three stages, so that no task holds an entire duplicate group.

1. Each task groups identical texts within each slice of its rows, before any shuffle.
2. Local groups are merged by digest and salt, which spreads a text's duplicates over many tasks.
3. The group leaders, at most one per salt and text, are merged by digest.

Every stage compares full texts. The digest is never relied on for equality.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    explode,
    row_number,
    sha2,
    size,
    spark_partition_id,
    when,
)

from stackwarden.llm.batches import lengths_to_offsets, map_slices
from stackwarden.llm.documents import filter_by_verdicts, row_key, sanitize_text
from stackwarden.operators.joins import salt_count
from stackwarden.workspace import materialize

_LOCAL_GROUP_SCHEMA = (
    "content string, members array<struct<doc_id: bigint, text_hash: bigint>>"
)
_SALTED_GROUP_KEY = ["digest", "salt", "salt_winner"]


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a text column as lowercase hex."""
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, *, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, digest, row_key` for every row.

    Texts are duplicates if they match after ASCII lowercasing; null and empty texts form one group.
    The largest id in each group is kept, and a null id only if the group has no other. Rows with
    the same id and text all count toward `group_size` and get the same verdict.

    Texts are compared in full regardless of length. Other columns are ignored, and empty input
    produces an empty DataFrame.
    """
    keyed_df = docs.select(row_key(), sanitize_text())
    local_groups_df = map_slices(
        keyed_df, "text", _merge_locally, _LOCAL_GROUP_SCHEMA
    ).withColumns(
        {
            "digest": digest(col("content")),
            "salt": spark_partition_id() % salt_count(docs),
        }
    )
    groups_df = materialize(_merge_across_salts(_merge_by_salt(local_groups_df)))
    leaders_df = groups_df.where("leads").select(
        *_SALTED_GROUP_KEY, "winner", "group_size"
    )
    members_df = groups_df.select(*_SALTED_GROUP_KEY, "members").join(
        leaders_df, _SALTED_GROUP_KEY
    )
    return members_df.withColumn("row_key", explode("members")).select(
        "row_key.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row_key") == col("winner")).alias("kept"),
        "digest",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row per group from `find_exact_duplicates`."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs))


def _merge_locally(rows: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    contents = pc.ascii_lower(rows["text"]).dictionary_encode()
    group_ids = contents.indices.to_numpy()
    members = rows["row_key"].take(np.argsort(group_ids, kind="stable"))
    return contents.dictionary, pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(group_ids)), members
    )


def _merge_by_salt(local_groups_df: DataFrame) -> DataFrame:
    """Add the max row key and row count per text and salt. Only the leader row keeps the text."""
    salt_window = Window.partitionBy("digest", "salt", "content")
    local_max_key = array_max("members")
    merged_df = local_groups_df.withColumns(
        {
            "salt_winner": F.max(local_max_key).over(salt_window),
            "copies": F.sum(size("members")).over(salt_window),
            "leads": row_number().over(salt_window.orderBy("members")) == 1,
        }
    )
    return merged_df.withColumn("content", when(col("leads"), col("content")))


def _merge_across_salts(salted_df: DataFrame) -> DataFrame:
    """Add each text's `winner` and `group_size` to its leaders; others stay salted to avoid skew."""
    text_window = Window.partitionBy(
        "digest", "content", when(~col("leads"), col("salt"))
    )
    max_key = F.max("salt_winner").over(text_window)
    group_size = F.sum("copies").over(text_window)
    return salted_df.withColumns({"winner": max_key, "group_size": group_size}).drop(
        "content"
    )
