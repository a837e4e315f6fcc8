"""Detect files whose public access is inconsistent with their item's state."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from stackwarden.catalog.items import content_files, published_items
from stackwarden.catalog.metadata import find_by_title
from stackwarden.catalog.model import Catalog
from stackwarden.codes import READ_ACTION, ResourceType
from stackwarden.functions.times import date_literal
from stackwarden.operators.joins import salted_join, skew_join
from stackwarden.operators.reach import broadcast_if_small
from stackwarden.workspace import materialize


def audit_public_access(catalog: Catalog, as_of: date, public_group: str) -> DataFrame:
    """Return `item_id, bitstream_id, collection_id, finding, policy_id` for flagged content files.

    A publicly readable file is 'withdrawn_public' or 'unpublished_public' if its item is withdrawn
    or unpublished, and 'embargo_bypassed' if it is embargoed and its item is published. A published
    file that is neither public nor embargoed is 'closed'. `policy_id` is the lowest id among the
    policies granting public read access.

    Item state is part of the join key, so the join only produces file-item pairs with a finding.
    """
    public_policies = _get_public_read_policies(catalog, as_of, public_group)
    files = skew_join(
        content_files(catalog, as_of), public_policies, "bitstream_id", "left"
    )
    is_public = col("policy_id").isNotNull()
    is_embargoed = col("embargo_until").isNotNull()
    finding_by_state = {
        "withdrawn": when(is_public, "withdrawn_public"),
        "unpublished": when(is_public, "unpublished_public"),
        "published": when(is_public & is_embargoed, "embargo_bypassed").when(
            ~is_public & ~is_embargoed, "closed"
        ),
    }
    findings = (
        files.withColumns(finding_by_state)
        .unpivot(
            ["bundle_id", "bitstream_id", "policy_id"],
            list(finding_by_state),
            "state",
            "finding",
        )
        .dropna(subset="finding")
    )
    bundles = salted_join(
        catalog["item2bundle"], _get_item_states(catalog), "item_id", "id"
    ).drop("id")
    return (
        skew_join(bundles.distinct(), findings.distinct(), ["bundle_id", "state"])
        .select("item_id", "bitstream_id", "collection_id", "finding", "policy_id")
        .distinct()
    )


def _get_public_read_policies(
    catalog: Catalog, as_of: date, public_group: str
) -> DataFrame:
    """Return the lowest `policy_id` per `bitstream_id` among active public read policies."""
    groups = materialize(
        find_by_title(catalog, ResourceType.GROUP, public_group).toDF("epersongroup_id")
    )
    read_policies = catalog["resourcepolicy"].where(
        (col("resource_type_id") == ResourceType.BITSTREAM)
        & (col("action_id") == READ_ACTION)
        & (col("start_date").isNull() | (col("start_date") <= date_literal(as_of)))
    )
    return (
        skew_join(
            read_policies, broadcast_if_small(groups), "epersongroup_id", "left_semi"
        )
        .groupBy(col("resource_id").alias("bitstream_id"))
        .agg(F.min("policy_id").alias("policy_id"))
    )


def _get_item_states(catalog: Catalog) -> DataFrame:
    published = published_items(catalog).select(
        "item_id", lit("published").alias("state")
    )
    fallback_state = when(col("withdrawn"), "withdrawn").otherwise("unpublished")
    return (
        catalog["item"]
        .join(published, "item_id", "left")
        .select("item_id", "owning_collection", coalesce("state", fallback_state))
        .toDF("item_id", "collection_id", "state")
    )
