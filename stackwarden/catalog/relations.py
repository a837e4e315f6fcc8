"""Graph queries over items that reference each other in their relation fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stackwarden.catalog.handles import address, get_handles
from stackwarden.catalog.metadata import RELATION_URI, REPLACED_BY, get_resource_values
from stackwarden.catalog.model import Catalog
from stackwarden.codes import ResourceType
from stackwarden.operators.graphs import connected_components, follow_successors
from stackwarden.operators.joins import skew_join

_HANDLE_SCHEME = "hdl:"


def cluster_related_items(catalog: Catalog) -> DataFrame:
    """Return the connected components of items linked by relation URIs, ignoring direction."""
    edges = _get_item_links(catalog, RELATION_URI).toDF("node", "neighbor")
    return connected_components(edges).withColumnRenamed("node", "item_id")


def resolve_replacement_chains(catalog: Catalog) -> DataFrame:
    """Return each superseded item's current version and hop count, or flag its chain as cyclic.

    If an item lists several replacements, the one with the highest id is its successor.
    """
    successors = (
        _get_item_links(catalog, REPLACED_BY).groupBy("item_id").agg(F.max("target_id"))
    )
    paths = follow_successors(successors.toDF("node", "successor"))
    chains = paths.toDF("item_id", "current_item_id", "hops")
    return chains.withColumn("loops", col("hops").isNull())


def _get_item_links(catalog: Catalog, field: str) -> DataFrame:
    """Return `item_id, target_id` where one existing item references another as 'hdl:<handle>'."""
    items = catalog.existing(ResourceType.ITEM)
    uris = get_resource_values(catalog, ResourceType.ITEM, field, "uri")
    uris = uris.where(col("uri").startswith(_HANDLE_SCHEME))
    handles = skew_join(
        get_handles(catalog, ResourceType.ITEM), items, "item_id", "left_semi"
    )
    targets = handles.select("item_id", address("handle", _HANDLE_SCHEME)).toDF(
        "target_id", "uri"
    )
    links = skew_join(skew_join(uris, items, "item_id", "left_semi"), targets, "uri")
    return links.where(col("item_id") != col("target_id")).select(
        "item_id", "target_id"
    )
