"""Reconcile the legacy and current layouts of a catalog that has both, to validate a migration."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stackwarden.catalog.accounts import attach_names
from stackwarden.catalog.items import attach_access
from stackwarden.catalog.layout import upgrade_layout
from stackwarden.catalog.metadata import TITLE, get_field_values
from stackwarden.catalog.model import NAMED_TYPES, Catalog
from stackwarden.codes import ResourceType
from stackwarden.operators.frames import union_by_name

_RESOURCE_KEY = ["resource_type_id", "resource_id"]


def find_layout_differences(catalog: Catalog, as_of: date) -> DataFrame:
    """Return `resource_type_id, resource_id, aspect, old_value, new_value` where layouts differ.

    `aspect` is a resource's 'title', an account's 'firstname' or 'lastname', or an item's
    'content', which is 'embargoed', 'open' or 'metadata_only'. The comparison is null-safe.
    """
    legacy_values = _get_resource_attributes(
        upgrade_layout(catalog), as_of
    ).withColumnRenamed("value", "old_value")
    current_values = _get_resource_attributes(catalog, as_of).withColumnRenamed(
        "value", "new_value"
    )
    return (
        union_by_name([legacy_values, current_values])
        .groupBy(*_RESOURCE_KEY, "aspect")
        .agg(
            F.min("old_value").alias("old_value"), F.min("new_value").alias("new_value")
        )
        .where(~col("old_value").eqNullSafe(col("new_value")))
    )


def _get_resource_attributes(catalog: Catalog, as_of: date) -> DataFrame:
    """Return one row per attribute of each existing resource, resolved as in the reports."""
    named_resources = catalog.named_resources.where(
        col("resource_type_id").isin(*NAMED_TYPES)
    )
    min_title = F.min("text_value").alias("title")
    titles = get_field_values(catalog, TITLE).groupBy(*_RESOURCE_KEY).agg(min_title)
    accounts = attach_names(catalog.existing(ResourceType.EPERSON), catalog)
    items = attach_access(catalog.existing(ResourceType.ITEM), catalog, as_of)
    access_status = (
        when(col("embargo_until").isNotNull(), "embargoed")
        .when(col("has_content"), "open")
        .otherwise("metadata_only")
    )
    attribute_dfs = [
        titles.join(named_resources, _RESOURCE_KEY, "left_semi"),
        accounts.select(
            *_resource_key_columns(ResourceType.EPERSON), "firstname", "lastname"
        ),
        items.select(
            *_resource_key_columns(ResourceType.ITEM), access_status.alias("content")
        ),
    ]
    return union_by_name(
        df.unpivot(_RESOURCE_KEY, None, "aspect", "value") for df in attribute_dfs
    )


def _resource_key_columns(kind: ResourceType) -> list[Column]:
    return [
        lit(kind).alias("resource_type_id"),
        col(kind.id_column).alias("resource_id"),
    ]
