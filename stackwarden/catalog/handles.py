"""Helpers for handles, the persistent identifiers used to build public URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from stackwarden.catalog.model import Catalog
from stackwarden.codes import ResourceType
from stackwarden.operators.joins import lookup

# The public resolver for handles.
URL_PREFIX = "http://hdl.handle.net/"


def get_handles(
    catalog: Catalog, resource_type: ResourceType, output_col: str = "handle"
) -> DataFrame:
    """Return one row per handle of a resource type: its id column and the handle as `output_col`."""
    handles = catalog["handle"].where(col("resource_type_id") == resource_type)
    return handles.select("resource_id", "handle").toDF(
        resource_type.id_column, output_col
    )


def lookup_collection_id(catalog: Catalog, handle: str) -> Column:
    """Return a handle's collection id (or null) as a scalar subquery for use in a filter."""
    matched = get_handles(catalog, ResourceType.COLLECTION).where(
        col("handle") == handle
    )
    return matched.select("collection_id").scalar()


def address(handle: Column | str, url_prefix: str = URL_PREFIX) -> Column:
    """Return the public URL for a handle, or null if the handle is null."""
    return concat(lit(url_prefix), handle)


def attach_handles(
    df: DataFrame,
    catalog: Catalog,
    resource_type: ResourceType = ResourceType.ITEM,
    url_prefix: str = URL_PREFIX,
    strict: bool = False,
) -> DataFrame:
    """Add each resource's minimum `handle` and its `url`. Both are null if it has no handle."""
    joined = lookup(
        df, resource_type.id_column, get_handles(catalog, resource_type), strict=strict
    )
    return joined.withColumn("url", address("handle", url_prefix))
