"""Account usage reports derived from the application logs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    substring,
    to_date,
)

from stackwarden.catalog import accounts
from stackwarden.catalog.model import Catalog
from stackwarden.functions.sketches import distinct_sketch
from stackwarden.functions.text import trim_and_lower
from stackwarden.functions.times import timestamp_ntz_literal
from stackwarden.logs.activity import LOGIN_KINDS, account_events
from stackwarden.operators.frames import union_by_name
from stackwarden.operators.joins import semi_join, skew_join
from stackwarden.operators.ordered import running_total
from stackwarden.sinks.store import Table, Update
from stackwarden.workspace import materialize

DAILY_USERS = Table("daily_users", "day date, sketch binary")


def dormant_accounts(
    lines: DataFrame, catalog: Catalog, idle_since: datetime
) -> DataFrame:
    """Return enabled accounts with no login since `idle_since`; `removable` means no dependents."""
    logins = account_events(lines, LOGIN_KINDS).groupBy("account")
    enabled_accounts = accounts.get_enabled_accounts(catalog).withColumn(
        "account", trim_and_lower("email")
    )
    dormant = (
        skew_join(
            enabled_accounts,
            logins.agg(F.max("ts").alias("last_login")),
            "account",
            "left",
        )
        .where(
            col("last_login").isNull()
            | (col("last_login") < timestamp_ntz_literal(idle_since))
        )
        .select("eperson_id", "email", "last_login")
        .transform(accounts.attach_submissions, catalog)
        .transform(accounts.attach_groups, catalog, titles=False)
        .transform(accounts.attach_subscriptions, catalog, titles=False)
    )
    return dormant.withColumn(
        "removable", greatest("num_items", "num_groups", "num_subs") == 0
    )


def autoregistered_accounts(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each auto-registered NetID with its account and login count since registration."""
    events = materialize(account_events(lines, ["autoregister", "login"]).distinct())
    registrations = (
        events.where(col("event") == "autoregister")
        .groupBy(col("account").alias("netid"))
        .agg(count("*").alias("registrations"), F.min("ts").alias("ts"))
    )
    accounts_by_netid = (
        catalog["eperson"]
        .groupBy(trim_and_lower("netid").alias("netid"))
        .agg(
            F.min("eperson_id").alias("eperson_id"),
            min_by(trim_and_lower("email"), "eperson_id").alias("account"),
        )
    )
    # No login has an empty account, so "" is a safe key for registrations without an email.
    registrations = materialize(
        registrations.join(accounts_by_netid, "netid", "left").fillna({"account": ""})
    )
    logins = semi_join(events.where(col("event") == "login"), registrations, "account")

    # Many NetIDs can share an email, so count logins with a reverse-chronological running total
    # per account to avoid a many-to-many join with registrations.
    timeline = union_by_name([registrations, logins.groupBy("account", "ts").count()])
    latest_first = [desc("ts"), asc_nulls_first("netid")]
    login_counts = running_total(
        timeline, ["account"], latest_first, col("count"), "logins_since"
    )
    return (
        login_counts.where(col("netid").isNotNull())
        .select("netid", "registrations", "ts", "eperson_id", "logins_since")
        .withColumnRenamed("ts", "first_registered")
    )


def merge_daily_users(transaction: Update, lines: DataFrame) -> DataFrame:
    """Merge daily HyperLogLog user sketches into the stored table. The merge is idempotent."""
    logins = account_events(lines, LOGIN_KINDS).groupBy(to_date("ts").alias("day"))
    sketches = union_by_name(
        [
            transaction.read(DAILY_USERS),
            logins.agg(distinct_sketch("account").alias("sketch")),
        ]
    )
    merged = sketches.groupBy("day").agg(hll_union_agg("sketch").alias("sketch"))
    return transaction.write(DAILY_USERS, merged)


def active_users(daily_users: DataFrame) -> DataFrame:
    """Estimate daily, monthly and all-time distinct users using only the daily sketches."""
    day = col("day").cast("string")
    periods = explode(array(day, substring(day, 1, 7), lit("all")))
    return (
        daily_users.withColumn("period", periods)
        .groupBy("period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_users"))
    )
