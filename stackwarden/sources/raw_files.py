"""List and read raw files on executors, with no restrictions on file names.

Spark's built-in file sources silently skip names starting with `_` or `.`, fail on `:` and strip
byte order marks. Logs come from hosts we do not control, so they are read through Arrow instead.
"""

import json
import os
import re
import sys
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from hashlib import sha256
from itertools import islice, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each compressed file extension to its Arrow codec and magic bytes.
CODECS = {
    ".gz": ("gzip", b"\x1f\x8b"),
    ".bz2": ("bz2", b"BZh"),
    ".zst": ("zstd", b"\x28\xb5\x2f\xfd"),
}

LISTING_SCHEMA = "path string, size bigint"

_CHUNK_BYTES = 4 << 20


class FileSystemCache:
    """A cache of file system connections, each opened on first use."""

    def __init__(self) -> None:
        self._opened: dict[str, tuple[FileSystem, str]] = {"": (LocalFileSystem(), "")}

    def locate(self, location: str) -> tuple[FileSystem, str]:
        """Resolve a path or URI to its file system and the path within that file system."""
        fs_uri, path = re.fullmatch(
            r"(?s)(\w+:(?://[^/]*)?|)(.*)", normalize_location(location)
        ).groups()
        if fs_uri not in self._opened:
            self._opened[fs_uri] = FileSystem.from_uri(
                re.sub("^s3a:", "s3:", fs_uri) + "/"
            )
        file_system, base_path = self._opened[fs_uri]
        return file_system, base_path.rstrip("/") + path

    def open(self, location: str) -> pa.NativeFile:
        """Open a file for reading raw bytes, without decompression."""
        file_system, path = self.locate(location)
        return file_system.open_input_file(path)

    def describe(self, location: str) -> FileInfo:
        """Return the file metadata for a location, which need not exist."""
        file_system, path = self.locate(location)
        return file_system.get_file_info(path)

    def children(self, location: str) -> list[FileInfo]:
        """List the entries of a directory."""
        file_system, path = self.locate(location)
        return file_system.get_file_info(FileSelector(path))


class Search(NamedTuple):
    """A base file or directory, and the globs to match at successive levels below it."""

    location: str
    globs: Sequence[str] = ()

    @classmethod
    def parse(cls, path: str, fs_cache: FileSystemCache) -> "Search":
        """Parse `path` as a literal path if it exists, and as a glob otherwise."""
        segments = normalize_location(path).split("/")
        for prefix in (
            segments,
            list(takewhile(lambda segment: not re.search(r"[*?[]", segment), segments)),
        ):
            if fs_cache.describe("/".join(prefix) or "/").type != FileType.NotFound:
                return cls("/".join(prefix) or "/", segments[len(prefix) :])
        raise FileNotFoundError(f"There is no file or folder {path}")

    def branches(
        self, fs_cache: FileSystemCache, info: FileInfo
    ) -> list[tuple["Search", FileInfo]]:
        """Return a search and metadata for each matching child, or an empty list for a file."""
        children = (
            fs_cache.children(self.location) if info.type == FileType.Directory else []
        )
        return [
            (
                Search(
                    f"{self.location.rstrip('/')}/{child.base_name}", self.globs[1:]
                ),
                child,
            )
            for child in children
            if not self.globs or fnmatchcase(child.base_name, self.globs[0])
        ]

    def files(
        self, fs_cache: FileSystemCache, info: FileInfo, pattern: str
    ) -> Iterator[tuple[str, int]]:
        """Recursively yield the location and size of each file whose name matches `pattern`."""
        if info.is_file and not self.globs and fnmatchcase(info.base_name, pattern):
            yield self.location, info.size
        for child_search, child_info in self.branches(fs_cache, info):
            yield from child_search.files(fs_cache, child_info, pattern)


class Listing(NamedTuple):
    """A file listing defined by a set of searches and a file name `pattern`."""

    searches: Sequence[Search]
    pattern: str

    @classmethod
    def from_json(cls, text: str) -> "Listing":
        """Deserialize a listing serialized with `json.dumps`."""
        searches, pattern = json.loads(text)
        return cls([Search(*search) for search in searches], pattern)

    def divided(self, max_partitions: int) -> list["Listing"]:
        """Partition the top-level entries, usually host directories, in round-robin order."""
        fs_cache, searches = FileSystemCache(), []
        for search in self.searches:
            children = search.branches(fs_cache, fs_cache.describe(search.location))
            searches += [child_search for child_search, _ in children] or [search]
        num_partitions = min(len(searches), max_partitions)
        return [
            Listing(searches[i::num_partitions], self.pattern)
            for i in range(num_partitions)
        ]

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield the location and size of each file."""
        fs_cache = FileSystemCache()
        for search in self.searches:
            yield from search.files(
                fs_cache, fs_cache.describe(search.location), self.pattern
            )


class ListingStream(DataSource):
    """A streaming source that emits all files in the `listing` option whenever the paths change."""

    @classmethod
    def name(cls) -> str:
        return "stackwarden_listing"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _ListingStreamReader(
            Listing.from_json(self.options["listing"]), int(self.options["tasks"])
        )


class _ListingStreamReader(DataSourceStreamReader):
    """A reader whose offset is a digest of all paths, so neither it nor Spark has to track them."""

    def __init__(self, listing: Listing, tasks: int) -> None:
        self._listing, self._tasks = listing, tasks

    def initialOffset(self) -> dict:
        return {"files": "none"}

    def latestOffset(self) -> dict:
        digests = (sha256(path.encode()).digest() for path, _ in self._listing.files())
        return {"files": hex(sum(map(int.from_bytes, digests)))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return list(map(InputPartition, self._listing.divided(self._tasks)))

    def read(self, partition: InputPartition) -> Iterator[tuple[str, int]]:
        return partition.value.files()


def normalize_location(location: str) -> str:
    """Return a URI without its trailing slash, or an absolute path for a local file."""
    location = re.sub("^file:(//)?", "", location)
    if re.match(r"\w+:/", location):
        return location.replace("/./", "/").rstrip("/")
    return os.path.abspath(location)


def list_files(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of `path, size` for the files in each JSON-encoded `listing`."""
    listings = (
        Listing.from_json(text)
        for batch in parts
        for text in batch["listing"].to_pylist()
    )
    files = (file for listing in listings for file in listing.files())
    while chunk := list(islice(files, 10_000)):
        yield pa.record_batch(list(map(pa.array, zip(*chunk))), ["path", "size"])


def count_line_feeds(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the line feed count of each `(path, start, length)` block as `feeds`.

    The count is null for blocks that extend to the end of the file.
    """
    fs_cache = FileSystemCache()

    def count_in_block(
        path: str, start: int, length: int | None, **_: object
    ) -> int | None:
        if length is None:
            return None
        with fs_cache.open(path) as file:
            file.seek(start)
            chunk_sizes = (
                min(remaining, _CHUNK_BYTES)
                for remaining in range(length, 0, -_CHUNK_BYTES)
            )
            return sum(file.read(size).count(b"\n") for size in chunk_sizes)

    for batch in blocks:
        newline_counts = [count_in_block(**block) for block in batch.to_pylist()]
        yield batch.append_column("feeds", pa.array(newline_counts, pa.int64()))


def read_lines(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read `host, file_name, line_no, line` from blocks with `feeds` and `feeds_before` columns.

    Each block owns the lines that follow its line feeds. The first block also owns the first line.
    """
    fs_cache = FileSystemCache()
    for block in (block for batch in blocks for block in batch.to_pylist()):
        line_no = block["feeds_before"] + 1
        first_no = line_no + (block["start"] > 0)
        last_no = sys.maxsize if block["feeds"] is None else line_no + block["feeds"]
        if first_no > last_no:
            continue
        with fs_cache.open(block["path"]) as file:
            for lines in _iter_line_batches(
                _open_decompressed(file, block["path"], block["start"])
            ):
                line_numbers = np.arange(
                    max(line_no, first_no), min(line_no + len(lines) - 1, last_no) + 1
                )
                block_lines = lines.slice(max(first_no - line_no, 0), len(line_numbers))
                key_columns = {
                    key: pa.repeat(block[key], len(block_lines))
                    for key in ("host", "file_name")
                }
                yield pa.record_batch(
                    {**key_columns, "line_no": line_numbers, "line": block_lines}
                )
                line_no += len(lines)
                if line_no > last_no:
                    break


def _open_decompressed(file: pa.NativeFile, path: str, start: int) -> pa.NativeFile:
    """Return a stream positioned at `start`, decompressing if needed.

    Magic bytes are checked because a file may keep its extension after being decompressed.
    """
    codec, magic = CODECS.get(path[path.rfind(".") :], (None, b""))
    is_compressed = codec and file.read(len(magic)) == magic
    file.seek(start)
    return pa.CompressedInputStream(file, codec) if is_compressed else file


def _iter_line_batches(stream: pa.NativeFile) -> Iterator[pa.Array]:
    line_buffer: list[bytes] = []
    while chunk := stream.read(_CHUNK_BYTES):
        complete, newline, remainder = chunk.rpartition(b"\n")
        if newline:
            yield pc.split_pattern(
                pa.array([b"".join([*line_buffer, complete])]), newline
            ).flatten()
            line_buffer = []
        line_buffer.append(remainder)
    if last_line := b"".join(line_buffer):
        yield pa.array([last_line])
