"""A crash-safe Parquet store with atomic multi-table updates.

Each update writes its rows to a separate folder and then commits them with an empty marker file.
Readers see only committed updates. Nothing is ever overwritten or deleted, so a failed attempt
does not affect readers and is safe to retry. A store supports only one writer at a time.
"""

import math
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, zeroifnull
from pyspark.sql.types import StructType

from stackwarden.operators.frames import literal_rows, union_by_name
from stackwarden.operators.joins import skew_join
from stackwarden.operators.reach import AffectedKeys
from stackwarden.workspace import hadoop_path

_COMMIT_MARKER_DIR = "_published"
# Spark does not push `timestamp_ntz` filters down to Parquet, so tables with a time column also
# store its date.
_DAY_COLUMN = "_day"


@dataclass(frozen=True)
class Table:
    """A table definition. Writes replace all rows with the same `key`, or append if it has none.

    Files are sorted by `cluster_by` to enable data skipping for filters on those columns.
    `time_column` lets readers skip old rows; an upsert must never move a row's timestamp backward.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    time_column: str | None = None


class _Segment(NamedTuple):
    """A folder containing the merged changes of versions `first` through `last`."""

    first: int
    last: int
    attempt: str

    @property
    def name(self) -> str:
        """The folder name, which sorts by last version and then by widest version range first."""
        return f"{self.last:010d}-{self.first:010d}-{self.attempt}"

    @classmethod
    def parse(cls, name: str) -> "_Segment":
        last, first, attempt = name.split("-")
        return cls(int(first), int(last), attempt)


class View:
    """A snapshot of a store's tables at one version."""

    def __init__(self, spark: SparkSession, folders: Sequence[str]) -> None:
        self._spark = spark
        self.folders = folders

    def read(self, table: Table, affected: AffectedKeys | None = None) -> DataFrame:
        """Return the table's current rows, optionally limited to those affected by a batch.

        The `affected` filter is applied before superseded rows are dropped, so only the requested
        rows are shuffled. For a keyed table, it must therefore reference only key columns.
        """
        if len(self.folders) <= 1 or not table.key:
            return self.all_versions(table, affected)
        layers = [
            self._scan(table, [folder], affected).withColumn("_layer", lit(index))
            for index, folder in enumerate(self.folders)
        ]
        updates = _filter_affected_rows(union_by_name(layers[1:]), table, affected)
        latest_layers = updates.groupBy(*table.key).agg(
            F.max("_layer").alias("_newest")
        )
        df = skew_join(
            _filter_affected_rows(union_by_name(layers), table, affected),
            latest_layers,
            table.key,
            "left",
        )
        return df.where(col("_layer") == zeroifnull("_newest")).drop(
            "_layer", "_newest"
        )

    def all_versions(
        self, table: Table, affected: AffectedKeys | None = None
    ) -> DataFrame:
        """Scan the table without deduplicating, so the result may include superseded rows."""
        if not self.folders:
            return literal_rows(self._spark, table.schema)
        return _filter_affected_rows(
            self._scan(table, self.folders, affected), table, affected
        )

    def _scan(
        self, table: Table, folders: Sequence[str], affected: AffectedKeys | None
    ) -> DataFrame:
        reader = self._spark.read.schema(f"{table.schema}, {_DAY_COLUMN} date")
        df = reader.parquet(*(f"{folder}/{table.name}" for folder in folders))
        if table.time_column and affected and affected.earliest is not None:
            df = df.where(col(_DAY_COLUMN) >= to_date(affected.earliest))
        return df.drop(_DAY_COLUMN)


def _filter_affected_rows(
    df: DataFrame, table: Table, affected: AffectedKeys | None
) -> DataFrame:
    return affected.within(df, table.time_column) if affected else df


class Update(View):
    """An uncommitted update. Reads see the prior snapshot, and each table can be written once."""

    def __init__(
        self, spark: SparkSession, folders: Sequence[str], target: str
    ) -> None:
        super().__init__(spark, folders)
        self._target = target
        self.written: set[str] = set()

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Write `df` to the table and return a scan of only the written rows."""
        output_df = df.to(StructType.fromDDL(table.schema))
        sort_columns = list(table.cluster_by)
        if table.time_column:
            output_df = output_df.withColumn(_DAY_COLUMN, to_date(table.time_column))
            sort_columns.append(_DAY_COLUMN)
        if sort_columns:
            output_df = output_df.sortWithinPartitions(*sort_columns)
        output_df.write.parquet(f"{self._target}/{table.name}")
        self.written.add(table.name)
        return View(self._spark, [self._target]).read(table)


@dataclass(frozen=True)
class Store:
    """A versioned set of `tables` stored in `folder`, with tiered compaction.

    Every `fan_in` updates are compacted into one folder, as are every `fan_in` of those, and so on.
    Readers thus open few folders, while each row is rewritten only a logarithmic number of times.
    """

    spark: SparkSession
    folder: str
    tables: Sequence[Table]
    fan_in: int = 8

    def current(self) -> View:
        """Return a snapshot as of the latest commit. Later updates do not affect it."""
        return View(self.spark, self._folders(self._segments()))

    @contextmanager
    def update(
        self, version: int | None = None, *, replace: bool = False
    ) -> Iterator[Update]:
        """Open a transaction that commits atomically, or commits nothing if the block raises.

        `version` defaults to the next version. A stream passes its batch ID, so a replayed batch
        reads the same snapshot as its first attempt and supersedes that attempt. If `replace` is
        set, the written rows replace the entire contents of the tables.
        """
        committed = self._segments()
        latest = committed[-1].last if committed else -1
        if version is None:
            version = latest + 1
        elif version < latest:
            raise ValueError(
                f"{self.folder} is at version {latest}; cannot write {version}."
            )
        snapshot = committed if version > latest else self._segments(version)
        with self._publishing(0 if replace else version, version, snapshot) as txn:
            yield txn
        if not replace:
            self._compact(version)

    def needed_folders(self) -> set[str]:
        """Return the folders required by readers or by a replay of the last update.

        Any other numbered folder is superseded or left over from a failed attempt. A retention
        policy may delete it once no job is running on the store.
        """
        current = self._segments()
        return set(
            self._folders(current + self._segments(current[-1].last if current else 0))
        )

    def _compact(self, version: int) -> None:
        span = 1
        while (version + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        if span == 1:
            return
        to_compact = [
            segment for segment in self._segments() if segment.first > version - span
        ]
        if len(to_compact) > 1:
            with self._publishing(to_compact[0].first, version, to_compact) as txn:
                for table in self.tables:
                    txn.write(table, txn.read(table).hint("rebalance"))

    @contextmanager
    def _publishing(
        self, first: int, last: int, snapshot: list[_Segment]
    ) -> Iterator[Update]:
        name = _Segment(first, last, uuid.uuid4().hex).name
        txn = Update(self.spark, self._folders(snapshot), f"{self.folder}/{name}")
        yield txn
        for table in self.tables:
            if table.name not in txn.written:
                txn.write(table, literal_rows(self.spark, table.schema))
        file_system, marker = hadoop_path(
            self.spark, f"{self.folder}/{_COMMIT_MARKER_DIR}/{name}"
        )
        file_system.create(marker, False).close()

    def _segments(self, before: float = math.inf) -> list[_Segment]:
        """Return the fewest committed segments covering versions below `before`, oldest first."""
        file_system, pattern = hadoop_path(
            self.spark, f"{self.folder}/{_COMMIT_MARKER_DIR}/*"
        )
        # Long-running streams leave many markers. They are sorted by name, so use binary search.
        markers = file_system.globStatus(pattern) or ()

        def get_segment(index: int) -> _Segment:
            return _Segment.parse(markers[index].getPath().getName())

        def count_ending_before(version: float) -> int:
            return bisect_left(
                range(len(markers)), version, key=lambda i: get_segment(i).last
            )

        segments = []
        while count := count_ending_before(before):
            widest = get_segment(count_ending_before(get_segment(count - 1).last))
            segments.append(widest)
            before = widest.first
        return segments[::-1]

    def _folders(self, segments: list[_Segment]) -> list[str]:
        return [f"{self.folder}/{segment.name}" for segment in segments]
