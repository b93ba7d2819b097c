"""Customers across tables and over time: profiles built from the account model
and the phone mart, and what changed between two builds of the mart."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import valid_on
from ledgerloom.operators.contacts import KNOWN_SOURCES, MASTER_SOURCE, TYPE_FLAGS, individual_versions
from ledgerloom.operators.periods import merge_periods, overlap_periods, periods_of

CUSTOMER = "mdm_customer_rk"
COMPARED_FLAGS = ("phone_num", "notification_flg", "atm_flg", "trust_system_flg", "duplication_flg", "main_dup_flg")


def _valid(df: DataFrame, day: _dt.date) -> DataFrame:
    return df.where(valid_on(F.col("effective_from_date"), F.col("effective_to_date"), day))


def customer_profiles(parties: DataFrame, types: DataFrame, links: DataFrame, accounts: DataFrame, mart: DataFrame,
                      day: _dt.date) -> DataFrame:
    """One row per natural person valid on ``day``, with name, accounts and main phones."""
    latest = F.min(F.struct(-F.unix_date("effective_from_date"), "counterparty_name"))
    persons = _valid(individual_versions(parties, types), day).groupBy("counterparty_rk").agg(latest["counterparty_name"].alias("customer_name"))
    since = parties.where(F.col("src_cd") == MASTER_SOURCE).groupBy("counterparty_rk").agg(F.min("effective_from_date").alias("customer_since"))
    owned = _valid(links, day).select("counterparty_rk", "account_num").distinct()
    live = _valid(accounts, day).where(~F.col("deleted_flg")).join(owned, "account_num").groupBy("counterparty_rk").agg(
        F.countDistinct("account_num").alias("live_accounts"), F.min("account_open_date").alias("first_account_open_date"),
        F.sort_array(F.collect_set("currency_cd")).alias("currencies"),
    )
    phones = mart.where("main_phone_flg").groupBy(F.col(CUSTOMER).alias("counterparty_rk")).agg(F.sort_array(F.collect_set("phone_num")).alias("main_phones"))
    joined = persons.join(since, "counterparty_rk").join(live, "counterparty_rk", "left").join(phones, "counterparty_rk", "left")
    none = F.array().cast("array<string>")
    return joined.select(
        F.col("counterparty_rk").alias(CUSTOMER), "customer_name", "customer_since", F.coalesce("live_accounts", F.lit(0)).alias("live_accounts"),
        "first_account_open_date", F.coalesce("currencies", none).alias("currencies"), F.coalesce("main_phones", none).alias("main_phones"),
    )


def _held(mart: DataFrame, build: str) -> DataFrame:
    """The main phones and the flags of each customer in a build, as sorted lists, NULL last."""
    phone = F.struct(F.col("phone_num").isNull().alias("last"), "phone_num")
    return mart.groupBy(CUSTOMER).agg(
        F.sort_array(F.collect_set(F.when(F.col("main_phone_flg"), phone))).alias(f"{build}_main"),
        F.sort_array(F.collect_set(F.struct(*COMPARED_FLAGS))).alias(f"{build}_flags"),
    )


def mart_version_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers whose main phones or flags differ between two builds of the mart."""
    both = _held(old, "old").join(_held(new, "new"), CUSTOMER, "full")

    def changed(what: str) -> Column:
        before, after = F.col(f"old_{what}"), F.col(f"new_{what}")
        return ~F.when(before.isNull(), F.size(after) == 0).when(after.isNull(), F.size(before) == 0).otherwise(before == after)

    def phones(build: str) -> Column:
        return F.coalesce(F.transform(f"{build}_main", lambda p: p["phone_num"]), F.array().cast("array<string>")).alias(f"{build}_main_phones")

    change = F.when(F.col("old_flags").isNull(), "added").when(F.col("new_flags").isNull(), "removed").otherwise("changed")
    return both.select(
        CUSTOMER, change.alias("change"), changed("main").alias("main_phone_changed"), changed("flags").alias("flags_changed"), phones("old"), phones("new"),
    ).where("main_phone_changed or flags_changed")


def phone_holders(parties: DataFrame, types: DataFrame, contacts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per number and natural person, the periods [valid_from, valid_to) in which
    the person held it: a contact with the number was valid, led to the person
    directly or over a bridge row valid then, and so was the person."""
    phones = contacts.where(
        F.col("src_cd").isin(*KNOWN_SOURCES) & F.col("contact_type_cd").isin(*[t for t, _ in TYPE_FLAGS]) & F.col("contact_desc").isNotNull()
    )
    held = periods_of(phones.withColumnRenamed("contact_desc", "phone_num"), ["phone_num", "counterparty_rk", "src_cd"])
    own = held.where(F.col("src_cd") == MASTER_SOURCE).select("phone_num", F.col("counterparty_rk").alias(CUSTOMER), "start", "end")
    bridged = overlap_periods(held.where(F.col("src_cd") != MASTER_SOURCE), periods_of(bridge, ["counterparty_rk", "uniq_counterparty_rk"]), "counterparty_rk")
    led = own.union(bridged.select("phone_num", "uniq_counterparty_rk", "start", "end"))
    persons = periods_of(individual_versions(parties, types), ["counterparty_rk"]).withColumnRenamed("counterparty_rk", CUSTOMER)
    return merge_periods(overlap_periods(led, persons, CUSTOMER)).withColumnsRenamed({"start": "valid_from", "end": "valid_to"})
