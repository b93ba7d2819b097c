"""Properties of jobs whose results SQL does not pin down: approximate
answers within their stated bounds, reruns that change nothing, and
refused or failed writes that leave the previous table in place."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.changes import event_time_history
from ledgerloom.operators.history import detect_delta, open_versions, stage_changes
from ledgerloom.plans import accounts as account_jobs
from ledgerloom.plans import changelog, mart
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_table
from tests.compare import as_multiset


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_approx_accounts_per_day_within_five_percent(spark, tables, table_set):
    root = tables[table_set]
    est = {r.change_day: r.accounts_estimate for r in changelog.approx_distinct_accounts_per_day(spark, root).collect()}
    log = read_table(spark, root, "account_changes").where(F.col("updated_dttm").isNotNull())
    exact = {r.d: r.n for r in log.groupBy(F.to_date("updated_dttm").alias("d")).agg(F.countDistinct("id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, (day, est[day], n)


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_approx_phone_numbers_within_five_percent(spark, tables, table_set):
    root = tables[table_set]
    est = {r.src_cd: r.numbers_estimate for r in mart.approx_distinct_phone_numbers(spark, root).collect()}
    contacts = read_table(spark, root, "counterparty_contact")
    exact = {r.src_cd: r.n for r in contacts.groupBy("src_cd").agg(F.countDistinct("contact_desc").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for src, n in exact.items():
        assert abs(est[src] - n) <= 0.05 * n, (src, est[src], n)


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_interval_quantiles_have_the_stated_rank(spark, tables, table_set):
    root = tables[table_set]
    history = event_time_history(read_table(spark, root, "account_changes")).where(F.col("has_next"))
    gaps = sorted(
        r.s for r in history.select(
            ((F.unix_micros("valid_to_dttm") - F.unix_micros("valid_from_dttm")) / 1e6).alias("s")
        ).collect()
    )
    n = len(gaps)
    for row in changelog.approx_change_interval_quantiles(spark, root).collect():
        below = sum(1 for g in gaps if g < row.seconds)
        at_most = sum(1 for g in gaps if g <= row.seconds)
        assert below / n - 0.01 <= row.q <= at_most / n + 0.01, (row.q, row.seconds, below / n, at_most / n)


def test_replaying_the_stage_adds_nothing(spark, tables):
    log = read_table(spark, tables["odd"], "account_changes")
    stage = stage_changes(log)
    first = detect_delta(stage, None, changelog.REFRESH_AS_OF, match="pair")
    history = open_versions(first, changelog.REFRESH_AS_OF)
    assert detect_delta(stage, history, changelog.REFRESH_AS_OF, match="pair").count() == 0
    assert detect_delta(stage, history, changelog.REFRESH_AS_OF).count() == 0


def test_id_assignment_rerun_assigns_nothing_twice(spark, tables):
    root = tables["odd"]
    accounts = read_table(spark, root, "bank_account")
    log = read_table(spark, root, "account_changes")
    store = TableStore(spark, tempfile.mkdtemp(prefix="ids-"))
    first = account_jobs.assign_ids(store, accounts, log)
    again = account_jobs.assign_ids(store, accounts, log)
    assert again.count() == first.count() == accounts.select("account_num").distinct().count()
    ids = sorted(r.id for r in again.collect())
    top = log.agg(F.max("id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_refused_load_keeps_previous_table(spark, tables):
    accounts = read_table(spark, tables["odd"], "bank_account")
    parties = read_table(spark, tables["odd"], "counterparty")
    links = read_table(spark, tables["odd"], "counterparty_x_account")
    store = TableStore(spark, tempfile.mkdtemp(prefix="model-"))
    clean = {"bank_account": account_jobs.model.model_tables(accounts, parties, links)["bank_account"]}
    account_jobs.load_account_model(store, clean)
    before = store.read("bank_account").count()
    # Made up for the test: one account row with its NOT NULL type removed.
    broken = clean["bank_account"].limit(1).withColumn("account_type", F.lit(None).cast("string"))
    report = account_jobs.load_account_model(store, {"bank_account": clean["bank_account"].unionByName(broken)})
    assert report[0][2] == 1 and report[0][3] == 0
    assert store.read("bank_account").count() == before
    assert store.read("bank_account_violations").count() == 1


def test_failed_write_leaves_previous_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.replace("t", spark.range(5))
    bad = spark.range(10).select(
        F.when(F.col("id") == 9, F.raise_error(F.lit("write fails half way"))).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert store.read("t").count() == 5


def test_incremental_refresh_resumes_after_failed_run(spark, tables, monkeypatch):
    from ledgerloom.plans import warehouse

    log = read_table(spark, tables["odd"], "account_changes")
    cuts = changelog.INCREMENTAL_CUTS
    root = tempfile.mkdtemp(prefix="refresh-")
    real_load = warehouse.load_history

    def failing_third_run(store, staged, as_of, match="any_hash", tag="", run_no=None):
        if run_no == 3:
            raise RuntimeError("run 3 fails")
        return real_load(store, staged, as_of, match, tag, run_no)

    monkeypatch.setattr(warehouse, "load_history", failing_third_run)
    with pytest.raises(RuntimeError):
        warehouse.incremental_refresh(TableStore(spark, root), log, cuts)
    monkeypatch.setattr(warehouse, "load_history", real_load)
    resumed = TableStore(spark, root)
    assert resumed.tags("history") == ["run=1", "run=2"]
    history = warehouse.incremental_refresh(resumed, log, cuts)
    whole = warehouse.incremental_refresh(TableStore(spark, tempfile.mkdtemp(prefix="refresh-")), log, cuts)
    assert as_multiset(history.collect()) == as_multiset(whole.collect())
    assert resumed.read("row_counts").count() == 16
