"""Merge duplicate accounts into one surviving account and reassign the rows that reference them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from stackwarden.catalog.accounts import cluster_duplicate_accounts
from stackwarden.catalog.model import CATALOG_SCHEMAS, LINKS, Catalog
from stackwarden.codes import ResourceType
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.joins import salted_join, with_group_totals
from stackwarden.sinks.store import Store, Table
from stackwarden.workspace import materialize

CHANGE_LOG = Table(
    "change_log",
    "source_table string, row_id bigint, old_eperson_id bigint, new_eperson_id bigint, "
    "outcome string",
    cluster_by=("source_table",),
)

# The (primary key, account id) columns of each table that references accounts.
_REFERENCES = {
    "eperson": ("eperson_id", "eperson_id"),
    "metadatavalue": ("metadata_value_id", "resource_id"),
    "resourcepolicy": ("policy_id", "resource_id"),
    "item": ("item_id", "submitter_id"),
    "epersongroup2eperson": ("id", "eperson_id"),
    "subscription": ("subscription_id", "eperson_id"),
}
MERGED_TABLES = {name: Table(name, CATALOG_SCHEMAS[name]) for name in _REFERENCES}


def merge_accounts(catalog: Catalog, output_dir: str) -> DataFrame:
    """Publish the merged tables and the change log together in `output_dir`, and return the log.

    In each cluster of duplicates, the lowest-id account that can log in survives, or the lowest-id
    account if none can. It inherits the others' submissions and any group memberships and
    subscriptions it lacks. Retired accounts are deleted with their metadata and the policies on them.
    """
    account_mapping = materialize(_build_account_mapping(catalog))
    store = Store(
        account_mapping.sparkSession, output_dir, [CHANGE_LOG, *MERGED_TABLES.values()]
    )
    with store.update(replace=True) as update:
        change_log = update.write(
            CHANGE_LOG,
            union_by_name(
                _build_change_log(catalog, n, account_mapping) for n in _REFERENCES
            ),
        )
        for table_name, table in MERGED_TABLES.items():
            update.write(
                table, _apply_changes(catalog[table_name], table_name, change_log)
            )
    return change_log


def _build_account_mapping(catalog: Catalog) -> DataFrame:
    """Return `old_eperson_id, new_eperson_id` for every clustered account, including survivors."""
    members = cluster_duplicate_accounts(catalog).join(catalog["eperson"], "eperson_id")
    sort_key = struct(
        col("can_log_in").eqNullSafe(False).alias("disabled"), "eperson_id"
    )
    members = materialize(members.select("eperson_id", "cluster_id", "can_log_in"))
    with_survivor = with_group_totals(
        members, "cluster_id", "eperson_id", kept=(F.min, sort_key)
    )
    return with_survivor.select("eperson_id", "kept.eperson_id").toDF(
        "old_eperson_id", "new_eperson_id"
    )


def _build_change_log(
    catalog: Catalog, table_name: str, account_mapping: DataFrame
) -> DataFrame:
    """Build the change log rows for one table."""
    id_column, account_column = _REFERENCES[table_name]
    df = catalog[table_name]
    if account_column == "resource_id":
        df = df.where(col("resource_type_id") == ResourceType.EPERSON)
    df = df.withColumns(
        {"row_id": col(id_column), "old_eperson_id": col(account_column)}
    )
    affected_rows = salted_join(df, account_mapping, "old_eperson_id", "row_id")

    should_move = lit(table_name == "item")
    if table_name in LINKS:
        # Null parent ids never compare equal, so each such link forms its own group.
        parent_id = col(LINKS[table_name].parent.id_column)
        dedup_key = struct(
            "new_eperson_id", parent_id, when(parent_id.isNull(), col("row_id"))
        )
        sort_key = struct(_is_retired().alias("retired"), "row_id")
        affected_rows = materialize(affected_rows.withColumn("target", dedup_key))
        affected_rows = with_group_totals(
            affected_rows, "target", "row_id", first=(F.min, sort_key)
        )
        should_move = col("row_id") == col("first.row_id")
    outcome = when(should_move, "moved").otherwise("dropped").alias("outcome")
    return affected_rows.where(_is_retired()).select(
        lit(table_name).alias("source_table"),
        "row_id",
        *account_mapping.columns,
        outcome
    )


def _apply_changes(df: DataFrame, table_name: str, change_log: DataFrame) -> DataFrame:
    id_column, account_column = _REFERENCES[table_name]
    changes = change_log.where(col("source_table") == table_name).withColumnRenamed(
        "row_id", id_column
    )
    retained_rows = df.join(changes, id_column, "left").where(
        ~col("outcome").eqNullSafe("dropped")
    )
    return retained_rows.withColumn(
        account_column, coalesce("new_eperson_id", account_column)
    )


def _is_retired() -> Column:
    return col("old_eperson_id") != col("new_eperson_id")
