"""Bucketed history: the bucket count stays with the table, and files stay few."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.history import stage_changes
from ledgerloom.plans import accounts, changelog
from ledgerloom.plans.warehouse import load_history
from ledgerloom.session import new_workspace, prepare
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.changes import rechain


def contents_of(df):
    return sorted(map(str, df.collect()))


def contents(store):
    return contents_of(store.read("history"))


def test_changed_bucket_count_loses_nothing(spark, tables):
    prepare(spark)
    log = read_table(spark, tables["sf0.001"], "account_changes")
    cut = dt.datetime(2024, 2, 15)
    early = F.col("updated_dttm") < F.lit(cut)
    loaded, chained = [], []
    for later in (4, 64):
        loads = TableStore(spark, new_workspace(spark, "buckets"))
        load_history(loads, stage_changes(log.where(early)), cut, buckets=4)
        load_history(loads, stage_changes(log), dt.datetime(2024, 4, 1), buckets=later)
        loaded.append(contents(loads))
        stream = TableStore(spark, new_workspace(spark, "buckets"))
        rechain(stream, log.where(early), buckets=4)
        rechain(stream, log.where(~early), buckets=later)
        chained.append(contents(stream))
    assert loaded[0] == loaded[1] and chained[0] == chained[1]
    files = list(Path(loads.root.removeprefix("file:")).glob("history/*/*/*/*.parquet"))
    assert 0 < len(files) <= 2 * 2 * 4


def test_failed_load_shows_none_of_its_tables(spark):
    store = TableStore(spark, new_workspace(spark, "loads"))
    rows = spark.range(100).withColumn("v", F.lit(1))
    with store.load("first"):
        store.patch("t", rows, "id", buckets=8)
        store.append("log", rows)
    with pytest.raises(ZeroDivisionError), store.load("second"):
        store.patch("t", rows.withColumn("v", F.lit(2)), "id")
        store.append("log", rows)
        assert store.read("log").count() == 200  # the load sees its own tables
        raise ZeroDivisionError
    again = TableStore(spark, store.root)
    assert again.tags("t") == again.tags("log") == ["first"]
    assert again.read("log").count() == 100 and again.read("t").agg(F.sum("v")).first()[0] == 100
    one = rows.where("id = 7")
    touched = again.read_touched("t", one, "id")
    assert 1 <= touched.count() < 100
    again.patch("t", touched.withColumn("v", F.lit(3)), "id")
    assert again.read("t").count() == 100 and again.read("t").where("v = 3").count() == touched.count()


def test_jobs_continue_in_their_folder(spark, tables):
    """A second call with the same folder writes nothing for the warehouse and numbers no account again."""
    folder = new_workspace(spark, "continued")
    first = contents_of(changelog.warehouse_incremental_refresh(spark, tables["odd"], f"{folder}/warehouse"))
    loads = TableStore(spark, f"{folder}/warehouse").tags("history")
    assert contents_of(changelog.warehouse_incremental_refresh(spark, tables["odd"], f"{folder}/warehouse")) == first
    assert TableStore(spark, f"{folder}/warehouse").tags("history") == loads == [f"run={k}" for k in (1, 2, 3, 4)]
    ids = contents_of(accounts.assign_account_ids(spark, tables["odd"], f"{folder}/ids"))
    assert contents_of(accounts.assign_account_ids(spark, tables["odd"], f"{folder}/ids")) == ids


def test_long_chain_is_one_component(spark):
    order = [(i * 7919) % 1000 for i in range(1000)]  # neighbours in the chain have distant ids
    rows = [(node, k + side) for k, node in enumerate(order) for side in (0, 1)]
    found = connected_components(spark.createDataFrame(rows, "n long, g long"), "n", "g")
    assert {tuple(r) for r in found.select("n", "component").collect()} == {(i, 0) for i in range(1000)}
