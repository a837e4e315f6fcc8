"""User account reports: names, dependent records and duplicate account detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, flatten, when

from stackwarden.catalog.handles import get_handles
from stackwarden.catalog.metadata import (
    FIRST_NAME,
    LAST_NAME,
    TITLE,
    get_field_values,
    get_resource_values,
)
from stackwarden.catalog.model import LINKS, Catalog
from stackwarden.codes import ResourceType
from stackwarden.functions.text import trim_and_lower, is_not_blank, join_sorted
from stackwarden.operators.graphs import connected_components, shared_key_edges
from stackwarden.operators.joins import lookup, skew_join, require_unique_match
from stackwarden.sinks.text import CsvFormat

USER_CLEANUP_CSV = CsvFormat(
    order_by=("email", "eperson_id"),
    is_unique=True,
    force_quote=("groups", "subscriptions"),
    omit=("eperson_id",),
)
SUBSCRIPTION_CSV = CsvFormat(
    order_by=("email", "coll_name", "coll_hdl", "sub_id"), force_quote=("coll_name",)
)


def get_memberships(catalog: Catalog, link_table: str) -> DataFrame:
    """Return a link table's distinct pairs of `eperson_id` and existing group or collection id."""
    parent_type = LINKS[link_table].parent
    links = catalog[link_table].select("eperson_id", parent_type.id_column).dropna()
    return skew_join(
        links, catalog.existing(parent_type), parent_type.id_column, "left_semi"
    ).distinct()


def attach_names(
    people: DataFrame,
    catalog: Catalog,
    require_both: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add `firstname` and `lastname`. With `require_both`, both are null if either is missing."""
    name_filters = {
        "firstname": catalog.is_field(FIRST_NAME),
        "lastname": catalog.is_field(LAST_NAME),
    }
    names = (
        get_field_values(catalog, FIRST_NAME, LAST_NAME, kind=ResourceType.EPERSON)
        .withColumns(name_filters)
        .groupBy(col("resource_id").alias("eperson_id"))
        .agg(
            *(
                F.min(when(col(column), col("text_value"))).alias(column)
                for column in name_filters
            ),
            *(count_if(column).alias(f"{column}_rows") for column in name_filters),
        )
    )
    if require_both:
        names = names.where((col("firstname_rows") > 0) & (col("lastname_rows") > 0))
    joined = skew_join(people, names, "eperson_id", "left")
    if strict:
        joined = joined.withColumns(
            {
                column: require_unique_match(
                    column, col(f"{column}_rows"), "eperson_id"
                )
                for column in name_filters
            }
        )
    return joined.select(*people.columns, *name_filters)


def attach_submissions(people: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `num_items`, the count of submitted items in any state. Expects one row per user."""
    items_by_submitter = catalog["item"].groupBy(
        col("submitter_id").alias("eperson_id")
    )
    counts = items_by_submitter.agg(count("*").alias("num_items"))
    return people.join(counts, "eperson_id", "left").fillna({"num_items": 0})


def attach_groups(
    people: DataFrame, catalog: Catalog, titles: bool = True
) -> DataFrame:
    """Add `num_groups` and, with `titles`, the `groups` list. Expects one row per user."""
    titles_col = "groups" if titles else None
    return _attach_memberships(
        people, catalog, "epersongroup2eperson", "num_groups", titles_col
    )


def attach_subscriptions(
    people: DataFrame, catalog: Catalog, titles: bool = True
) -> DataFrame:
    """Add `num_subs` and, with `titles`, the `subscriptions` list. Expects one row per user."""
    titles_col = "subscriptions" if titles else None
    return _attach_memberships(people, catalog, "subscription", "num_subs", titles_col)


def build_user_cleanup_report(
    catalog: Catalog, enabled_only: bool = False, strict: bool = False
) -> DataFrame:
    """Build a profile of each account showing the impact of deleting it.

    The password hash is reduced to a length category at the scan and never passed downstream.
    """
    people = get_enabled_accounts(catalog) if enabled_only else catalog["eperson"]
    people = people.select(
        "eperson_id", "email", "can_log_in", "netid", _classify_password_hash()
    )
    people = attach_names(attach_submissions(people, catalog), catalog, True, strict)
    profiles = attach_subscriptions(attach_groups(people, catalog), catalog)
    return profiles.select(
        *people.columns, "num_groups", "num_subs", "groups", "subscriptions"
    )


def get_enabled_accounts(catalog: Catalog) -> DataFrame:
    """Return accounts that can log in, treating a null `can_log_in` as true."""
    return catalog["eperson"].where(~col("can_log_in").eqNullSafe(False))


def build_subscription_report(catalog: Catalog, strict: bool = False) -> DataFrame:
    """Return all subscriptions whose user and collection both exist."""
    people = catalog["eperson"].select("eperson_id", "email", "can_log_in")
    subscriptions = skew_join(catalog["subscription"], people, "eperson_id")
    subscriptions = skew_join(
        subscriptions,
        catalog.existing(ResourceType.COLLECTION),
        "collection_id",
        "left_semi",
    )
    subscriptions = lookup(
        attach_names(subscriptions, catalog, strict=strict),
        "collection_id",
        get_handles(catalog, ResourceType.COLLECTION, "coll_hdl"),
        get_resource_values(catalog, ResourceType.COLLECTION, TITLE, "coll_name"),
        strict=strict,
    )
    return subscriptions.select(
        col("subscription_id").alias("sub_id"),
        col("eperson_id").alias("usr_id"),
        "email",
        "firstname",
        "lastname",
        "can_log_in",
        col("collection_id").alias("coll_id"),
        "coll_hdl",
        "coll_name",
    )


def cluster_duplicate_accounts(catalog: Catalog) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email or campus login (`netid`)."""
    identifiers = (
        catalog["eperson"]
        .unpivot("eperson_id", ["email", "netid"], "kind", "identifier")
        .where(is_not_blank("identifier"))
        .select(
            col("eperson_id").alias("node"),
            "kind",
            trim_and_lower("identifier").alias("identifier"),
        )
    )
    clusters = connected_components(
        shared_key_edges(identifiers, ["identifier", "kind"])
    )
    return clusters.withColumnRenamed("node", "eperson_id")


def _classify_password_hash() -> Column:
    length = F.length("password")
    return (
        when(length >= 128, "long_pwh")
        .when(length >= 32, "norm_pwh")
        .when(length.isNotNull(), "short_pwh")
        .alias("pw_hash")
    )


def _attach_memberships(
    people: DataFrame,
    catalog: Catalog,
    link_table: str,
    count_col: str,
    titles_col: str | None,
) -> DataFrame:
    parent_type = LINKS[link_table].parent
    memberships = get_memberships(catalog, link_table)
    agg_exprs = [count("*").alias(count_col)]
    fill_values = {count_col: 0}
    if titles_col:
        titles = (
            get_resource_values(catalog, parent_type, TITLE, "title")
            .dropna()
            .groupBy(parent_type.id_column)
        )
        titles = titles.agg(collect_list("title").alias("titles"))
        memberships = skew_join(memberships, titles, parent_type.id_column, "left")
        agg_exprs.append(
            join_sorted(flatten(collect_list("titles")), "||").alias(titles_col)
        )
        fill_values[titles_col] = ""
    summaries = memberships.groupBy("eperson_id").agg(*agg_exprs)
    return people.join(summaries, "eperson_id", "left").fillna(fill_values)
