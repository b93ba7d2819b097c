"""Periods joined, cut and merged: on every day the account dimension shows what
the accounts of that day show; and matching stays linear for a hot number."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from ledgerloom.operators import accounts as model
from ledgerloom.operators import matching
from ledgerloom.operators.periods import merge_periods
from ledgerloom.plans import accounts
from ledgerloom.sources.tables import read_table
from tests.compare import as_multiset, diff

TABLES = ("bank_account", "counterparty_x_account", "counterparty", "dict_currency", "dict_status", "dict_balance_account", "dict_bank_branch")


def test_dimension_shows_the_accounts_of_any_day(spark, tables):
    frames = [read_table(spark, tables["odd"], t) for t in TABLES]
    history = accounts.account_dimension_history(spark, tables["odd"])
    for day in (_dt.date(2015, 6, 30), _dt.date(2023, 7, 1), _dt.date(2024, 1, 1), _dt.date(2998, 12, 31)):
        shown = history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to") > F.lit(day))).drop("valid_from", "valid_to").collect()
        expected = model.accounts_as_of(*frames, day).collect()
        assert as_multiset(shown) == as_multiset(expected), diff(shown, expected)


def test_a_hot_number_does_not_pair_its_holders(spark):
    """Made-up parties that all carry one placeholder number; each name has one master and one local party."""
    n = 5000
    ids = spark.range(n)
    name = F.concat(F.lit("Person "), F.col("id"))
    source = lambda s: F.lit(s).alias("src_cd")
    parties = ids.select(F.col("id").alias("counterparty_rk"), F.upper(name).alias("counterparty_name"), source("MDMP")).union(
        ids.select((F.col("id") + n), F.concat(F.lit(" "), F.regexp_replace(name, " ", "  ")), source("RTLL"))
    )
    contacts = parties.select("counterparty_rk", F.lit("+7 (000) 000-00-00").alias("contact_desc"), F.lit("HomePhone").alias("contact_type_cd"), "src_cd")
    bridge = spark.createDataFrame([], "counterparty_rk long, uniq_counterparty_rk long, effective_from_date date, effective_to_date date")
    found = matching.bridge_match_candidates(parties, contacts, bridge, _dt.date(2024, 4, 1))
    assert found.where("counterparty_rk = uniq_counterparty_rk + 5000 and shared_numbers = 1 and candidates = 1").count() == found.count() == n
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_merging_sorts_once_and_keeps_no_rows_in_an_aggregate(spark):
    day = lambda n: _dt.date(2024, 1, 1) + _dt.timedelta(n)
    periods = [("a", 0, 9), ("a", 2, 4), ("a", 9, 12), ("a", 13, 14), ("a", 13, 14), ("b", 12, 13), (None, 0, 1), (None, 1, 2)]
    rows = spark.createDataFrame([(v, day(s), day(e)) for v, s, e in periods], "value string, start date, end date")
    merged = merge_periods(rows)
    expected = [("a", day(0), day(12)), ("a", day(13), day(14)), ("b", day(12), day(13)), (None, day(0), day(2))]
    assert as_multiset(merged.collect()) == as_multiset(spark.createDataFrame(expected, merged.schema).collect())
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan
