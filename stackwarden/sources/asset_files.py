"""Checksum computation for a file store backed by either a table or a folder of files."""

import hashlib
import os
from collections.abc import Iterator
from enum import StrEnum

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import md5, sha1, sha2

_READ_BYTES = 8 << 20


class ChecksumAlgorithm(StrEnum):
    """Supported hash algorithms for catalog checksums."""

    MD5 = "md5"
    SHA1 = "sha1"
    SHA256 = "sha256"
    SHA512 = "sha512"

    @property
    def digits(self) -> int:
        """The length of the hex digest."""
        return 2 * hashlib.new(self.value, usedforsecurity=False).digest_size


def table_checksums(
    asset_file: DataFrame, algorithm: ChecksumAlgorithm = ChecksumAlgorithm.MD5
) -> DataFrame:
    """Return `store_path, actual_checksum` for a table of files, without shuffling the bytes."""
    digests = {
        ChecksumAlgorithm.MD5: md5("file_bytes"),
        ChecksumAlgorithm.SHA1: sha1("file_bytes"),
        ChecksumAlgorithm.SHA256: sha2("file_bytes", 256),
        ChecksumAlgorithm.SHA512: sha2("file_bytes", 512),
    }
    return asset_file.select("store_path", digests[algorithm].alias("actual_checksum"))


def folder_checksums(
    bitstream: DataFrame,
    folder: str,
    algorithm: ChecksumAlgorithm = ChecksumAlgorithm.MD5,
) -> DataFrame:
    """Return `store_path, actual_checksum` for the files in `folder` referenced by the catalog.

    Tasks open and stream the files directly, because Spark's `binaryFile` source lists the whole
    store first, skips empty files and cannot read files over 2 GiB. The checksum is null if the
    file does not exist or the path escapes the folder. Any other error fails the job, so an
    unreadable store is not reported as missing files.
    """
    location = folder if ":/" in folder else os.path.abspath(folder)
    file_system, root = pyarrow.fs.FileSystem.from_uri(location)
    if file_system.get_file_info(root).type != pyarrow.fs.FileType.Directory:
        raise NotADirectoryError(f"The file store {folder} is not a folder")
    # Capture a plain string so the closure sent to executors does not depend on this package.
    digest_name = ChecksumAlgorithm(algorithm).value

    def compute_checksum(store_path: str) -> str | None:
        path = f"{root}/{store_path}"
        if {"", ".."} & set(store_path.split("/")) or not file_system.get_file_info(
            path
        ).is_file:
            return None
        digest = hashlib.new(digest_name, usedforsecurity=False)
        with file_system.open_input_stream(path, compression=None) as stream:
            while chunk := stream.read(_READ_BYTES):
                digest.update(chunk)
        return digest.hexdigest()

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [
                compute_checksum(path) for path in batch["store_path"].to_pylist()
            ]
            yield batch.append_column(
                "actual_checksum", pa.array(checksums, pa.string())
            )

    # Path rows are tiny but expensive to process, so their partitions must not be coalesced.
    num_tasks = 4 * bitstream.sparkSession.sparkContext.defaultParallelism
    paths = (
        bitstream.select("store_path")
        .dropna()
        .distinct()
        .repartition(num_tasks, "store_path")
    )
    return paths.mapInArrow(add_checksums, "store_path string, actual_checksum string")
