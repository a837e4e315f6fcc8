"""Jobs for user accounts, groups and permissions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stackwarden.catalog import access, accounts, exposure, merging
from stackwarden.catalog.layout import Layout
from stackwarden.codes import ResourceType
from stackwarden.logs import usage
from stackwarden.logs.lines import LOG_NAMES, LogNames
from stackwarden.plans import site
from stackwarden.plans.common import LogFiles, job, open_catalog, open_logs, publish_csv
from stackwarden.workspace import output_folder


@job()
def user_cleanup_report(
    spark: SparkSession,
    data_dir: str,
    *,
    only_can_log_in: bool = False,
    strict: bool = False,
    layout: Layout = Layout.CURRENT,
    out: str | None = None,
) -> DataFrame:
    """Write a CSV profile of every account: hash class, names, submissions, groups, subscriptions.

    No output holds the password hash itself.
    """
    catalog = open_catalog(spark, data_dir, layout)
    report = accounts.build_user_cleanup_report(catalog, only_can_log_in, strict)
    return publish_csv(report, out, accounts.USER_CLEANUP_CSV)


@job()
def subscription_report(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    layout: Layout = Layout.CURRENT,
    out: str | None = None,
) -> DataFrame:
    """Write all subscriptions as CSV, with handles to distinguish collections that share a name."""
    report = accounts.build_subscription_report(
        open_catalog(spark, data_dir, layout), strict
    )
    return publish_csv(report, out, accounts.SUBSCRIPTION_CSV)


@job(required=["group_name"])
def group_authorizations(
    spark: SparkSession,
    data_dir: str,
    *,
    group_name: str = site.AUDITED_GROUP,
    strict: bool = False,
    layout: Layout = Layout.CURRENT,
    out: str | None = None,
) -> DataFrame:
    """Write the policies granted to one group as CSV, with readable types, actions and labels."""
    report = access.group_authorizations(
        open_catalog(spark, data_dir, layout), group_name, strict
    )
    return publish_csv(report, out, access.GROUP_AUTHORIZATIONS_CSV)


@job()
def resource_names(
    spark: SparkSession, data_dir: str, *, layout: Layout = Layout.CURRENT
) -> DataFrame:
    """Label each resource referenced by a policy with its position in the hierarchy."""
    return access.get_resource_names(open_catalog(spark, data_dir, layout))


@job()
def user_permission_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = site.AS_OF
) -> DataFrame:
    """Count the resources each user has permissions on through group membership."""
    return access.summarize_user_permissions(open_catalog(spark, data_dir), as_of)


@job()
def public_access_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = site.AS_OF,
    public_group: str = site.PUBLIC_GROUP,
    layout: Layout = Layout.CURRENT,
) -> DataFrame:
    """Find original files where public read access is incorrectly granted or missing."""
    return exposure.audit_public_access(
        open_catalog(spark, data_dir, layout), as_of, public_group
    )


@job()
def person_names(
    spark: SparkSession,
    data_dir: str,
    *,
    require_both: bool = True,
    strict: bool = False,
    layout: Layout = Layout.CURRENT,
) -> DataFrame:
    """List each user's first and last name; by default, omit both if either is missing."""
    catalog = open_catalog(spark, data_dir, layout)
    users = catalog.existing(ResourceType.EPERSON)
    return accounts.attach_names(users, catalog, require_both, strict)


@job()
def user_submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items submitted by each user, including withdrawn and unfinished items."""
    catalog = open_catalog(spark, data_dir)
    return accounts.attach_submissions(catalog.existing(ResourceType.EPERSON), catalog)


@job()
def user_groups(
    spark: SparkSession, data_dir: str, *, layout: Layout = Layout.CURRENT
) -> DataFrame:
    """Count and list the groups that each user belongs to."""
    catalog = open_catalog(spark, data_dir, layout)
    return accounts.attach_groups(catalog.existing(ResourceType.EPERSON), catalog)


@job()
def user_subscriptions(
    spark: SparkSession, data_dir: str, *, layout: Layout = Layout.CURRENT
) -> DataFrame:
    """Count and list the collections that each user subscribes to."""
    catalog = open_catalog(spark, data_dir, layout)
    return accounts.attach_subscriptions(
        catalog.existing(ResourceType.EPERSON), catalog
    )


@job()
def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate accounts linked by a shared email or campus login."""
    return accounts.cluster_duplicate_accounts(open_catalog(spark, data_dir))


@job(required=["out"])
def account_merge(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Merge duplicate accounts, write the updated tables and return the change log."""
    return merging.merge_accounts(
        open_catalog(spark, data_dir), output_folder(spark, out)
    )


@job()
def dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = site.AS_OF,
    idle_days: int = 30,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Find enabled accounts without a recent login and flag those with no dependent records."""
    lines = open_logs(spark, data_dir, log_files, log_names)
    catalog = open_catalog(spark, data_dir)
    return usage.dormant_accounts(lines, catalog, as_of - timedelta(days=idle_days))


@job()
def autoregistered_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    log_files: LogFiles = (),
    log_names: LogNames = LOG_NAMES,
) -> DataFrame:
    """Match auto-registration events to accounts and count each account's subsequent logins."""
    lines = open_logs(spark, data_dir, log_files, log_names)
    catalog = open_catalog(spark, data_dir)
    return usage.autoregistered_accounts(lines, catalog)
