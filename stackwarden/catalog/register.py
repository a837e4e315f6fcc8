"""The source database's register of item URLs, keyed by its own record identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from stackwarden.catalog.handles import attach_handles
from stackwarden.catalog.metadata import IDENTIFIER, get_resource_values
from stackwarden.catalog.model import Catalog
from stackwarden.codes import ResourceType
from stackwarden.functions.text import is_not_blank
from stackwarden.operators.joins import skew_join
from stackwarden.sinks.store import Store, Table

REGISTER = Table(
    "register", "identifier string, item_id bigint, url string, outcome string"
)


def export_item_urls(catalog: Catalog, items: DataFrame | None = None) -> DataFrame:
    """Return one `identifier, item_id, url` row per identifier, for items that have a handle.

    `items` defaults to all non-withdrawn items. If several items share an identifier, the one with
    the highest id is used.
    """
    if items is None:
        items = catalog["item"].where(~col("withdrawn").eqNullSafe(True))
    item_urls = attach_handles(items.select("item_id"), catalog).where(
        col("url").isNotNull()
    )
    identifiers = get_resource_values(
        catalog, ResourceType.ITEM, IDENTIFIER, "identifier"
    )
    return (
        skew_join(identifiers.where(is_not_blank("identifier")), item_urls, "item_id")
        .groupBy("identifier")
        .agg(F.max("item_id").alias("item_id"), max_by("url", "item_id").alias("url"))
    )


def upsert_register(export: DataFrame, register_dir: str) -> DataFrame:
    """Upsert an export into the register in `register_dir`, created if needed, and return its rows.

    Incoming records overwrite existing ones. `outcome` records the result for each identifier:
    'inserted', 'updated', 'unchanged', or 'kept' if it is absent from the export.
    """
    store = Store(export.sparkSession, register_dir, [REGISTER])
    record = struct("item_id", "url")
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    with store.update(replace=True) as update:
        existing = update.read(REGISTER).select("identifier", record.alias("old"))
        joined = existing.join(
            export.select("identifier", record.alias("new")), "identifier", "full"
        )
        merged = joined.withColumns({"record": coalesce(new, old), "outcome": outcome})
        return update.write(
            REGISTER, merged.select("identifier", "record.*", "outcome")
        )
