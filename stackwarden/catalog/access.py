"""Access control reports: policies, group grants and human-readable resource labels."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
)

from stackwarden.catalog.accounts import get_memberships
from stackwarden.catalog.metadata import TITLE, get_field_values, find_by_title
from stackwarden.catalog.model import LINKS, Catalog
from stackwarden.codes import ACTION_NAMES, RESOURCE_TYPE_NAMES, ResourceType
from stackwarden.functions.logic import decode
from stackwarden.functions.times import date_literal
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.joins import (
    semi_join,
    salted_join,
    skew_join,
    require_unique_match,
)
from stackwarden.operators.unions import union_sizes
from stackwarden.sinks.text import CsvFormat
from stackwarden.workspace import materialize, settings

GROUP_AUTHORIZATIONS_CSV = CsvFormat(
    order_by=("resource_type", "resource_name", "action_name", "policy_id"),
    force_quote=("resource_name", "group_name"),
)

_RESOURCE_KEY = ["resource_id", "resource_type_id"]

_PARTITION_SIZE_CONFIGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)


def attach_resource_names(
    df: DataFrame, catalog: Catalog, strict: bool = False
) -> DataFrame:
    """Add a `resource_name` label for each row's `resource_type_id` and `resource_id`.

    Communities and groups are labeled by title and users by email. A collection is labeled
    'Collection {Community}', and the resources it owns '<<Collection {Community}>>'. A broken
    ancestor chain yields null. With multiple chains, the minimum label is used, or the job fails
    if `strict` is set.
    """
    titles = materialize(_get_titles(catalog))
    collections = _rank_collections(catalog, titles)
    joined = skew_join(
        df, _resolve_labels(catalog, titles, collections), _RESOURCE_KEY, "left"
    )
    label = (
        require_unique_match("label", col("chains"), "resource_id")
        if strict
        else col("label")
    )
    ranked = _materialize_with_smaller_partitions(
        joined.select(*df.columns, label.alias("label"), "owner_rank")
    )
    owner_labels = collections.select("owner_rank", _owner_label().alias("owner_label"))
    labeled = salted_join(ranked, owner_labels, "owner_rank", _RESOURCE_KEY, "left")
    return labeled.select(
        *df.columns, coalesce("label", "owner_label").alias("resource_name")
    )


def get_resource_names(catalog: Catalog) -> DataFrame:
    """Return every resource referenced by a policy, with its label."""
    resources = catalog["resourcepolicy"].select("resource_type_id", "resource_id")
    return attach_resource_names(resources.dropna().distinct(), catalog)


def group_authorizations(
    catalog: Catalog, group_name: str, strict: bool = False
) -> DataFrame:
    """Return the policies granted directly to groups titled `group_name`, with readable labels."""
    groups = find_by_title(catalog, ResourceType.GROUP, group_name).toDF(
        "epersongroup_id"
    )
    policies = materialize(
        semi_join(catalog["resourcepolicy"], groups, "epersongroup_id")
    )
    return attach_resource_names(
        policies, _prune_to_ancestors(policies, catalog), strict
    ).select(
        "policy_id",
        "resource_id",
        decode("resource_type_id", RESOURCE_TYPE_NAMES, "UNKNOWN_TYPE").alias(
            "resource_type"
        ),
        "resource_name",
        decode("action_id", ACTION_NAMES, "UNKNOWN_ACTION").alias("action_name"),
        lit(group_name).alias("group_name"),
    )


def summarize_user_permissions(catalog: Catalog, as_of: date) -> DataFrame:
    """Summarize accessible resources and granting groups per user, resource type and action."""
    memberships = skew_join(
        get_memberships(catalog, "epersongroup2eperson"),
        catalog.existing(ResourceType.EPERSON),
        "eperson_id",
        "left_semi",
    ).select(col("eperson_id").alias("owner"), col("eperson_group_id").alias("set_id"))
    group_cols = ["resource_type_id", "action_id"]
    grants = (
        catalog["resourcepolicy"]
        .where(col("start_date").isNull() | (col("start_date") <= date_literal(as_of)))
        .select("epersongroup_id", "resource_id", *group_cols)
        .toDF("set_id", "element", *group_cols)
        .dropna()
    )
    access_counts = union_sizes(memberships, grants, group_cols)
    return access_counts.toDF("eperson_id", *group_cols, "resources", "via_groups")


def _prune_to_ancestors(resources: DataFrame, catalog: Catalog) -> Catalog:
    """Filter the catalog's items and their link tables to the ancestor chains of `resources`."""

    def get_resource_ids(resource_type: ResourceType) -> DataFrame:
        filtered = resources.where(col("resource_type_id") == resource_type)
        return filtered.select(col("resource_id").alias(resource_type.id_column))

    files = get_resource_ids(ResourceType.BITSTREAM)
    file_links = materialize(
        semi_join(catalog["bundle2bitstream"], files, "bitstream_id")
    )
    bundles = union_by_name([get_resource_ids(ResourceType.BUNDLE), file_links])
    bundle_links = materialize(semi_join(catalog["item2bundle"], bundles, "bundle_id"))
    items = semi_join(
        catalog["item"],
        union_by_name([get_resource_ids(ResourceType.ITEM), bundle_links]),
        "item_id",
    )
    return catalog.replacing(
        bundle2bitstream=file_links, item2bundle=bundle_links, item=items
    )


def _resolve_labels(
    catalog: Catalog, titles: DataFrame, collections: DataFrame
) -> DataFrame:
    """Return each resource's `label` or `owner_rank`, and its number of ancestor `chains`.

    Ranks are surrogate keys for the long collection labels. They are propagated down the hierarchy
    and aggregated to one per resource at each level, so a resource with many parents does not cause
    join fan-out in its children.
    """
    item_collections = catalog["item"].withColumnRenamed(
        "owning_collection", "resource_id"
    )
    items = salted_join(item_collections, collections, "resource_id", "item_id").select(
        *_resource_key_columns(ResourceType.ITEM), "owner_rank", "chains"
    )
    bundles = _propagate_to_children(catalog, "item2bundle", items, "owner_rank")
    bitstreams = _propagate_to_children(
        catalog, "bundle2bitstream", bundles, "owner_rank"
    )
    people = catalog["eperson"].select(
        *_resource_key_columns(ResourceType.EPERSON), col("email").alias("label")
    )
    title_labels = _filter_by_resource_types(
        titles, ResourceType.COMMUNITY, ResourceType.GROUP
    )
    return union_by_name(
        [
            title_labels,
            collections.drop("owner_rank"),
            items,
            bundles,
            bitstreams,
            people,
        ]
    )


def _rank_collections(catalog: Catalog, titles: DataFrame) -> DataFrame:
    """Return each collection's `label`, `chains` and unique `owner_rank` in `_owner_label` order.

    The result is materialized so that all downstream consumers see the same ranks.
    """
    # Add the braces before aggregating, because they affect which label sorts first.
    community_suffix = concat(lit(" {"), "label", lit("}"))
    communities = _filter_by_resource_types(titles, ResourceType.COMMUNITY).withColumn(
        "label", community_suffix
    )
    parent_labels = _propagate_to_children(
        catalog, "community2collection", communities, "label"
    )
    return materialize(
        _filter_by_resource_types(titles, ResourceType.COLLECTION)
        .join(parent_labels.toDF(*_RESOURCE_KEY, "community", "parents"), _RESOURCE_KEY)
        .select(
            *_RESOURCE_KEY,
            concat("label", "community").alias("label"),
            (col("chains") * col("parents")).alias("chains"),
        )
        .orderBy(_owner_label().asc_nulls_last())
        .withColumn("owner_rank", monotonically_increasing_id())
    )


def _owner_label() -> Column:
    """Build the label inherited by a collection's items, bundles and bitstreams."""
    return concat(lit("<<"), "label", lit(">>"))


def _materialize_with_smaller_partitions(df: DataFrame) -> DataFrame:
    """Materialize `df` using half the session's configured shuffle partition size.

    Ids and ranks compress far better than text, so a partition of the usual size needs more memory.
    """
    spark = df.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with settings(
        spark,
        {
            key: (parse_bytes(spark.conf.get(key)) + 1) // 2
            for key in _PARTITION_SIZE_CONFIGS
        },
    ):
        return materialize(df)


def _get_titles(catalog: Catalog) -> DataFrame:
    resource_types = (
        ResourceType.COLLECTION,
        ResourceType.COMMUNITY,
        ResourceType.GROUP,
    )
    existing_keys = union_by_name(
        catalog.existing(t).select(*_resource_key_columns(t)) for t in resource_types
    )
    return (
        get_field_values(catalog, TITLE)
        .where(col("resource_type_id").isin(*resource_types))
        .groupBy(*_RESOURCE_KEY)
        .agg(F.min("text_value").alias("label"), count("*").alias("chains"))
        .join(existing_keys, _RESOURCE_KEY)
    )


def _propagate_to_children(
    catalog: Catalog, link_table: str, parents: DataFrame, value_col: str
) -> DataFrame:
    """Assign each child the minimum `value_col` of its parents and the sum of their `chains`."""
    link = LINKS[link_table]
    links = catalog[link_table].withColumnRenamed(link.parent.id_column, "resource_id")
    # Otherwise Spark infers this filter for the next level only, and runs this level's join twice.
    links = links.where(col(link.child.id_column).isNotNull())
    return (
        salted_join(links, parents, "resource_id", link.id_column)
        .select(*_resource_key_columns(link.child), value_col, "chains")
        .groupBy(*_RESOURCE_KEY)
        .agg(F.min(value_col).alias(value_col), F.sum("chains").alias("chains"))
    )


def _filter_by_resource_types(
    resources: DataFrame, *resource_types: ResourceType
) -> DataFrame:
    return resources.where(col("resource_type_id").isin(*resource_types))


def _resource_key_columns(resource_type: ResourceType) -> list[Column]:
    return [
        col(resource_type.id_column).alias("resource_id"),
        lit(resource_type).alias("resource_type_id"),
    ]
