"""Point-in-time snapshots of the catalog's 20 tables, in a directory shared by all reports."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.util import inheritable_thread_target

from stackwarden.catalog.model import CATALOG_SCHEMAS, Catalog
from stackwarden.operators.frames import literal_rows, union_by_name
from stackwarden.sinks.store import Store, Table

# Cluster these tables by the columns that reports filter on.
_CLUSTERING = {
    "metadatavalue": ("resource_type_id", "metadata_field_id"),
    "resourcepolicy": ("resource_type_id", "start_date"),
    "handle": ("resource_type_id",),
}

_TABLES = {
    name: Table(name, schema, cluster_by=_CLUSTERING.get(name, ()))
    for name, schema in CATALOG_SCHEMAS.items()
}
REJECTED_ROWS = Table("rejected", "packed_table string, reason string, row_json string")


def snapshot_store(spark: SparkSession, snapshot_dir: str) -> Store:
    """Return the store for the snapshots in `snapshot_dir`."""
    return Store(spark, snapshot_dir, [*_TABLES.values(), REJECTED_ROWS])


def write_snapshot(
    catalog: Catalog,
    snapshot_dir: str,
    rejected: DataFrame | None = None,
    max_workers: int = 8,
) -> None:
    """Write all tables and commit them atomically; until then, readers see the previous snapshot.

    Tables are written concurrently because most are too small to saturate a cluster.
    """
    table_dfs = [(table, catalog[name]) for name, table in _TABLES.items()]
    if rejected is not None:
        table_dfs.append((REJECTED_ROWS, rejected))
    spark = catalog["item"].sparkSession
    with (
        snapshot_store(spark, snapshot_dir).update(replace=True) as txn,
        ThreadPoolExecutor(max_workers) as pool,
    ):
        futures = [
            pool.submit(inheritable_thread_target(spark)(txn.write), table, df)
            for table, df in table_dfs
        ]
        for future in futures:
            future.result()


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> Catalog | None:
    """Return the latest committed snapshot in `snapshot_dir`, or None if there is none."""
    view = snapshot_store(spark, snapshot_dir).current()
    return Catalog(lambda name: view.read(_TABLES[name])) if view.folders else None


def snapshot_row_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return `source_table, row_count` for each table in the latest snapshot, even if empty."""
    store = snapshot_store(spark, snapshot_dir)
    view = store.current()
    zero_counts = [(table.name, 0) for table in store.tables]
    row_markers = (
        view.read(table).select(
            lit(table.name).alias("source_table"), lit(1).alias("rows")
        )
        for table in store.tables
    )
    counts = union_by_name(
        [
            literal_rows(spark, "source_table string, rows int", zero_counts),
            *row_markers,
        ]
    )
    return counts.groupBy("source_table").agg(F.sum("rows").alias("row_count"))
