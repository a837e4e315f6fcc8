"""Reports on file store usage and reclaimable space."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    get,
    grouping_id,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from stackwarden.catalog.model import Catalog
from stackwarden.codes import FULLY_SUPPORTED
from stackwarden.operators.frames import literal_rows, union_by_name
from stackwarden.operators.joins import salted_join, skew_join
from stackwarden.operators.unions import union_totals
from stackwarden.workspace import materialize

# Subtotal scopes indexed by grouping id (bit 1 is collection, bit 0 is format).
_SCOPES = ["detail", "collection", "format", "total"]


def find_reclaimable_files(asset_file: DataFrame, bitstream: DataFrame) -> DataFrame:
    """Return reclaimable files: 'orphan', 'deleted', or a 'copy' of the live file at `kept_path`.

    Nothing is deleted. Files are compared by SHA-256, so their bytes are read once and not shuffled.
    """
    referenced_paths = bitstream.groupBy("store_path").agg(
        bool_or(~col("deleted").eqNullSafe(True)).alias("needed")
    )
    size = octet_length("file_bytes").cast("bigint")
    digests = asset_file.select(
        "store_path",
        size.alias("size_bytes"),
        when(size > 0, unhex(sha2("file_bytes", 256))).alias("digest"),
    )
    files = materialize(digests.join(referenced_paths, "store_path", "left"))
    duplicate_digests = (
        files.where(col("needed") & col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("store_path").alias("original"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    is_needed = col("needed")
    is_duplicate = is_needed & (col("store_path") != col("original"))
    reason = (
        when(is_needed.isNull(), "orphan")
        .when(~is_needed, "deleted")
        .when(is_duplicate, "copy")
    )
    kept_path = when(is_duplicate, col("original"))
    return (
        salted_join(files, duplicate_digests, "digest", "store_path", "left")
        .select(
            "store_path",
            reason.alias("reason"),
            "size_bytes",
            kept_path.alias("kept_path"),
        )
        .where(col("reason").isNotNull())
    )


def storage_by_collection_format(catalog: Catalog) -> DataFrame:
    """Count live files and bytes by owning collection and format, with subtotals and a grand total.

    A file is counted once for each collection that owns an item containing it.
    """
    dimensions = ["collection_id", "bitstream_format_id"]
    formats = catalog["bitstreamformatregistry"]
    details = skew_join(
        _aggregate_storage(catalog), formats, "bitstream_format_id", "left"
    )
    unsupported_count = when(
        ~col("support_level").eqNullSafe(FULLY_SUPPORTED), col("files")
    )
    # A cube over empty input has no grand total, so add a zero-count placeholder row.
    placeholder = literal_rows(details.sparkSession, "files bigint", [(0,)])
    totals = (
        union_by_name([details, placeholder])
        .cube(*dimensions)
        .agg(
            get(lit(_SCOPES), grouping_id().cast("int")).alias("scope"),
            F.sum("files").alias("files"),
            zeroifnull(F.sum("total_bytes")).alias("total_bytes"),
            zeroifnull(F.sum(unsupported_count)).alias("unsupported_files"),
        )
    )
    return totals.where((col("files") > 0) | (col("scope") == "total")).select(
        "scope", *dimensions, "files", "total_bytes", "unsupported_files"
    )


def _aggregate_storage(catalog: Catalog) -> DataFrame:
    """Compute `files` and `total_bytes` per owning collection and format."""
    item_collections = catalog["item"].select(
        "item_id", col("owning_collection").alias("collection_id")
    )
    bundles = salted_join(
        catalog["item2bundle"], item_collections.dropna(), "item_id", "id"
    )
    live_bitstreams = catalog["bitstream"].where(~col("deleted"))
    files = salted_join(
        catalog["bundle2bitstream"], live_bitstreams, "bitstream_id", "id"
    ).select(
        col("bundle_id").alias("set_id"),
        col("bitstream_id").alias("element"),
        "bitstream_format_id",
        "size_bytes",
    )
    return union_totals(
        bundles.select("collection_id", "bundle_id").toDF("owner", "set_id").dropna(),
        files.dropna(subset="set_id"),
        by=["bitstream_format_id"],
        files=(F.sum, lit(1)),
        total_bytes=(F.sum, "size_bytes"),
    ).withColumnRenamed("owner", "collection_id")
