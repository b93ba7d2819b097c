"""Proposing master parties for local parties that the identity bridge leaves alone.

A local party and a master match if they have a name and a phone number in
common.  Both together are the key of one equijoin.  Thousands of parties
carry the same placeholder number, and many share a common name, but few
share both, so no number or name brings all its holders together.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import valid_on
from ledgerloom.operators.contacts import KNOWN_SOURCES, MASTER_SOURCE, TYPE_FLAGS
from ledgerloom.operators.sequence import group_count_join

LOCAL_SOURCES = tuple(s for s in KNOWN_SOURCES if s != MASTER_SOURCE)
NUMBER_DIGITS = 11


def plain_name(name: Column) -> Column:
    """A name in lower case, with one space for each run of white space of any kind."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def plain_number(contact: Column) -> Column:
    """The first eleven digits of a phone number, 7 for a leading 8; NULL for anything else."""
    digits = F.substring(F.regexp_replace(contact, "[^0-9]", ""), 1, NUMBER_DIGITS)
    return F.when(digits.rlike(rf"^[78][0-9]{{{NUMBER_DIGITS - 1}}}$"), F.concat(F.lit("7"), F.substring(digits, 2, NUMBER_DIGITS - 1)))


def unbridged_parties(parties: DataFrame, bridge: DataFrame, day: _dt.date) -> DataFrame:
    """Keys of local parties without a bridge row that leads to a master on ``day``."""
    masters = parties.where(F.col("src_cd") == MASTER_SOURCE).select(F.col("counterparty_rk").alias("uniq_counterparty_rk"))
    bridged = bridge.where(valid_on(F.col("effective_from_date"), F.col("effective_to_date"), day)).join(masters, "uniq_counterparty_rk", "left_semi")
    local = parties.where(F.col("src_cd").isin(*LOCAL_SOURCES)).select("counterparty_rk").distinct()
    return local.join(bridged, "counterparty_rk", "left_anti")


def names_with_numbers(parties: DataFrame, contacts: DataFrame, sources: tuple[str, ...]) -> DataFrame:
    """Every name and number that the parties of some systems ever had together."""
    mine = F.col("src_cd").isin(*sources)
    numbers = contacts.where(mine & F.col("contact_type_cd").isin(*[t for t, _ in TYPE_FLAGS])).select("counterparty_rk", plain_number(F.col("contact_desc")).alias("number"))
    names = parties.where(mine).select("counterparty_rk", plain_name(F.col("counterparty_name")).alias("name"))
    return names.distinct().join(numbers.where("number is not null").distinct(), "counterparty_rk")


def bridge_match_candidates(parties: DataFrame, contacts: DataFrame, bridge: DataFrame, day: _dt.date) -> DataFrame:
    """Masters proposed for each unbridged local party, with the number of
    phone numbers they share and of masters proposed for the party."""
    local = names_with_numbers(parties, contacts, LOCAL_SOURCES).join(unbridged_parties(parties, bridge, day), "counterparty_rk", "left_semi")
    masters = names_with_numbers(parties, contacts, (MASTER_SOURCE,)).withColumnRenamed("counterparty_rk", "uniq_counterparty_rk")
    found = (
        local.join(masters, ["name", "number"]).groupBy("counterparty_rk", "uniq_counterparty_rk")
        .agg(F.countDistinct("number").alias("shared_numbers"))
    )
    return group_count_join(found, ["counterparty_rk"], "candidates").select(
        "counterparty_rk", "uniq_counterparty_rk", "shared_numbers", "candidates"
    )
