"""Checks and summaries around the phone mart: quality of the written mart,
dropped contacts and per-source coverage, shared numbers, the identity
bridge and counterparty version chains."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import OPEN_DATE, count_where, valid_on
from ledgerloom.operators.contacts import (
    CONTACT_COLUMNS,
    KNOWN_SOURCES,
    MASTER_SOURCE,
    bridged_masters,
    current_bridge,
    current_person_keys,
)
from ledgerloom.operators.overlaps import overlapping_pairs
from ledgerloom.operators.sequence import join_on_keys


def _one_row_checks(pairs: list[tuple[str, DataFrame]]) -> DataFrame:
    """Stack one-row, one-column frames into (check_name, failures)."""
    out = None
    for name, frame in pairs:
        row = frame.select(F.lit(name).alias("check_name"), F.col(frame.columns[0]).cast("bigint").alias("failures"))
        out = row if out is None else out.unionByName(row)
    return out


def mart_quality_checks(mart: DataFrame) -> DataFrame:
    """Six business checks on the mart, one row each, 0 when clean."""
    start, end = F.col("business_start_dt"), F.col("business_end_dt")
    basic = mart.agg(
        count_where(F.col("mdm_customer_rk").isNull()).alias("null_customer_key"),
        count_where(F.col("phone_num").isNull()).alias("null_phone_num"),
        count_where(start >= end).alias("empty_interval"),
    )
    dups = (
        mart.groupBy("mdm_customer_rk", "phone_num", "business_start_dt").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
    )
    overlaps = overlapping_pairs(
        mart, ["mdm_customer_rk", "phone_num"], "business_start_dt", "business_end_dt", bucket="year"
    ).agg(F.coalesce(F.sum("overlapping_pairs"), F.lit(0)).alias("v"))
    main = (
        mart.groupBy("mdm_customer_rk").agg(count_where(F.col("main_phone_flg")).alias("mains"))
        .agg(count_where(F.col("mains") != 1).alias("v"))
    )
    return _one_row_checks([
        ("null_customer_key", basic.select("null_customer_key")),
        ("null_phone_num", basic.select("null_phone_num")),
        ("duplicate_key", dups),
        ("empty_interval", basic.select("empty_interval")),
        ("overlapping_interval", overlaps),
        ("customers_without_one_main_phone", main),
    ])


def _current_on(day: _dt.date):
    return valid_on(F.col("business_start_dt"), F.col("business_end_dt"), day)


def customer_contact_summary(mart: DataFrame, day: _dt.date) -> DataFrame:
    """Per customer: rows, distinct numbers, main-phone rows, rows current on
    ``day``, and distinct notification numbers.  Counted per (customer,
    number) first, so the distinct counts need no second distinct pass."""
    per_number = mart.groupBy("mdm_customer_rk", "phone_num").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("main_phone_flg")).alias("mains"),
        count_where(_current_on(day)).alias("current"),
        F.max(F.coalesce(F.col("notification_flg"), F.lit(False))).alias("notif"),
    )
    has_num = F.col("phone_num").isNotNull()
    return per_number.groupBy("mdm_customer_rk").agg(
        F.sum("rows").cast("bigint").alias("mart_rows"),
        count_where(has_num).alias("phone_numbers"),
        F.sum("mains").cast("bigint").alias("main_phone_rows"),
        F.sum("current").cast("bigint").alias("current_rows"),
        count_where(has_num & F.col("notif")).alias("notification_numbers"),
    )


def current_main_phone(mart: DataFrame, day: _dt.date) -> DataFrame:
    """Main phone rows current on ``day``; ties all stay."""
    return mart.where(F.coalesce(F.col("main_phone_flg"), F.lit(False)) & _current_on(day)).select(
        "mdm_customer_rk", "phone_num", "phone_type_cd", "business_start_dt", "notification_flg"
    )


def _key_resolution(persons: DataFrame, bridge: DataFrame, as_of: _dt.datetime):
    """Three key sets, each flagged: current person keys (``_person``), keys
    with a current bridge row (``_bridged``), and keys whose current bridge
    rows reach a current person (``_reaches``)."""
    keys = current_person_keys(persons, as_of)
    has_bridge = current_bridge(bridge, as_of).select("counterparty_rk").distinct()
    reaches = bridged_masters(bridge, keys, as_of).select("counterparty_rk").distinct()
    return (
        keys.withColumn("_person", F.lit(True)),
        has_bridge.withColumn("_bridged", F.lit(True)),
        reaches.withColumn("_reaches", F.lit(True)),
    )


def contact_resolution(contacts: DataFrame, persons: DataFrame, bridge: DataFrame,
                       as_of: _dt.datetime) -> DataFrame:
    """Contact rows with the reason they reach no current person (NULL when they do)."""
    keys, has_bridge, reaches = _key_resolution(persons, bridge, as_of)
    tagged = join_on_keys(contacts, keys, ["counterparty_rk"], ["_person"])
    tagged = join_on_keys(tagged, has_bridge, ["counterparty_rk"], ["_bridged"])
    tagged = join_on_keys(tagged, reaches, ["counterparty_rk"], ["_reaches"])
    src = F.col("src_cd")
    reason = (
        F.when(~F.coalesce(src.isin(*KNOWN_SOURCES), F.lit(False)), F.lit("unknown_source"))
        .when(src == MASTER_SOURCE, F.when(F.col("_person").isNull(), F.lit("not_a_current_person")))
        .when(F.col("_bridged").isNull(), F.lit("no_current_bridge"))
        .when(F.col("_reaches").isNull(), F.lit("bridge_to_non_person"))
    )
    return tagged.withColumn("reason", reason).drop("_person", "_bridged", "_reaches")


def unmatched_contacts(contacts: DataFrame, persons: DataFrame, bridge: DataFrame,
                       as_of: _dt.datetime) -> DataFrame:
    """Distinct contact rows the mart drops, with the first reason that applies."""
    resolved = contact_resolution(contacts.select(*CONTACT_COLUMNS).distinct(), persons, bridge, as_of)
    return resolved.where(F.col("reason").isNotNull()).select(*CONTACT_COLUMNS, "reason")


def contact_source_coverage(contacts: DataFrame, persons: DataFrame, bridge: DataFrame,
                            as_of: _dt.datetime) -> DataFrame:
    """Per source: rows read, rows reaching a current person, rows dropped,
    and distinct master customers reached.

    Rows are counted per (source, key) first; only those small counts meet
    the bridge, so a key with many rows is combined before any join."""
    per_key = contacts.groupBy("src_cd", "counterparty_rk").agg(F.count(F.lit(1)).alias("rows"))
    reasons = contact_resolution(per_key, persons, bridge, as_of)
    keys = current_person_keys(persons, as_of)
    pairs = bridged_masters(bridge, keys, as_of)
    known = F.col("src_cd").isin(*KNOWN_SOURCES)
    masters_direct = per_key.where(F.col("src_cd") == MASTER_SOURCE).join(keys, "counterparty_rk", "left_semi").select(
        "src_cd", F.col("counterparty_rk").alias("master_rk")
    )
    masters_bridged = (
        per_key.where(known & (F.col("src_cd") != MASTER_SOURCE)).join(pairs, "counterparty_rk")
        .select("src_cd", F.col("uniq_counterparty_rk").alias("master_rk"))
    )
    customers = (
        masters_direct.unionByName(masters_bridged).distinct()
        .groupBy("src_cd").agg(F.count(F.lit(1)).alias("resolved_customers"))
    )
    counts = reasons.groupBy("src_cd").agg(
        F.sum("rows").cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_resolved"),
    )
    joined = join_on_keys(counts, customers, ["src_cd"], ["resolved_customers"])
    return joined.select(
        "src_cd",
        "rows_read",
        "rows_resolved",
        (F.col("rows_read") - F.col("rows_resolved")).alias("rows_dropped"),
        F.coalesce(F.col("resolved_customers"), F.lit(0)).cast("bigint").alias("resolved_customers"),
    )


def shared_phone_numbers(resolved: DataFrame) -> DataFrame:
    """Numbers attached to two or more master customers.

    Rows are first counted per (number, customer, source); customers and
    sources are then counted per number by two small aggregates, so a
    number carried by very many customers is never gathered in one list."""
    per_triple = (
        resolved.where(F.col("phone_num").isNotNull())
        .groupBy("phone_num", "counterparty_rk", "src_cd").agg(F.count(F.lit(1)).alias("rows"))
    )
    customers = (
        per_triple.groupBy("phone_num", "counterparty_rk").agg(F.sum("rows").alias("rows"))
        .groupBy("phone_num").agg(
            F.count(F.lit(1)).alias("customers"), F.sum("rows").cast("bigint").alias("contact_rows")
        )
        .where(F.col("customers") >= 2)
    )
    sources = (
        per_triple.select("phone_num", "src_cd").distinct()
        .groupBy("phone_num").agg(F.count(F.lit(1)).alias("sources"))
    )
    return customers.join(sources, "phone_num").select(
        "phone_num", "customers", "contact_rows", "sources"
    )


def approx_distinct_numbers(contacts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL contact values per source."""
    return contacts.groupBy("src_cd").agg(
        F.approx_count_distinct("contact_desc", rsd).cast("double").alias("numbers_estimate")
    )


def bridge_integrity(bridge: DataFrame, parties: DataFrame, day: _dt.date) -> DataFrame:
    """Bridge keys that cannot resolve to exactly one existing master on ``day``."""
    masters = (
        parties.where(F.col("src_cd") == MASTER_SOURCE)
        .select(F.col("counterparty_rk").alias("uniq_counterparty_rk")).distinct()
    )
    null_master = bridge.where(F.col("uniq_counterparty_rk").isNull()).select(
        "counterparty_rk", F.lit("null_master").alias("problem")
    )
    unknown = (
        bridge.where(F.col("uniq_counterparty_rk").isNotNull())
        .join(masters, "uniq_counterparty_rk", "left_anti")
        .select("counterparty_rk", F.lit("unknown_master").alias("problem"))
    )
    several = (
        bridge.where(valid_on(F.col("effective_from_date"), F.col("effective_to_date"), day))
        .groupBy("counterparty_rk").agg(F.countDistinct("uniq_counterparty_rk").alias("n"))
        .where(F.col("n") >= 2)
        .select("counterparty_rk", F.lit("several_current_masters").alias("problem"))
    )
    return null_master.unionByName(unknown).unionByName(several).distinct()


def counterparty_versions_at(parties: DataFrame, day: _dt.date) -> DataFrame:
    """Counterparty rows valid on ``day`` under [from, to)."""
    return parties.where(valid_on(F.col("effective_from_date"), F.col("effective_to_date"), day))


def counterparty_version_overlaps(parties: DataFrame) -> DataFrame:
    """Per (key, source) and problem: empty intervals, missing ends and
    overlapping pairs of distinct rows (a missing end read as open)."""
    rows = parties.distinct()
    keys = ["counterparty_rk", "src_cd"]
    start, end = F.col("effective_from_date"), F.col("effective_to_date")
    simple = rows.groupBy(*keys).agg(
        count_where(start >= end).alias("empty_interval"),
        count_where(end.isNull()).alias("missing_end"),
    )
    stacked = simple.select(
        *keys,
        F.explode(F.array(
            F.struct(F.lit("empty_interval").alias("problem"), F.col("empty_interval").alias("cases")),
            F.struct(F.lit("missing_end").alias("problem"), F.col("missing_end").alias("cases")),
        )).alias("p"),
    ).select(*keys, "p.problem", "p.cases")
    overlaps = overlapping_pairs(rows, keys, "effective_from_date", "effective_to_date", bucket="month",
                                 open_end=OPEN_DATE).select(
        *keys, F.lit("overlap").alias("problem"), F.col("overlapping_pairs").alias("cases")
    )
    return stacked.unionByName(overlaps).where(F.col("cases") > 0).select(
        *keys, "problem", F.col("cases").cast("bigint").alias("cases")
    )
