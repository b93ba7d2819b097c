"""Streaming jobs over a change log split into several files, read one file
per micro-batch, with a stop and restart half way: the final tables equal
the batch results over the whole log.  Copies of one change are spread
over different files, so deduplication has to work across batches."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.changes import HISTORY_COLUMNS, event_time_history, latest_state
from ledgerloom.operators.merge import visible_rows
from ledgerloom.operators.reports import operation_totals, status_ratios
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_table, stream_table
from ledgerloom.streaming import changes as streams
from tests.compare import as_multiset, diff

PARTS = 4


@pytest.fixture(scope="module")
def split_log(spark, tables):
    """The odd change log written as PARTS files; returns (folder, full log)."""
    log = read_table(spark, tables["odd"], "account_changes")
    folder = tempfile.mkdtemp(prefix="split-log-")
    tagged = log.withColumn("_part", F.floor(F.rand(7) * PARTS).cast("int"))
    rows = tagged.collect()
    for p in range(PARTS):
        part = spark.createDataFrame([r for r in rows if r["_part"] == p], tagged.schema).drop("_part")
        part.coalesce(1).write.parquet(f"{folder}/staging/account_changes_{p}.parquet")
    return folder, log


def _publish_part(folder: str, p: int) -> None:
    import shutil

    shutil.copytree(f"{folder}/staging/account_changes_{p}.parquet", f"{folder}/live/account_changes_{p}.parquet")


def _run_in_two_steps(spark, split_log, start):
    folder, log = split_log
    live = tempfile.mkdtemp(prefix="live-", dir=folder)
    store = TableStore(spark, f"{live}/store")
    checkpoint = f"{live}/checkpoint"

    def copy(p):
        import shutil

        shutil.copytree(f"{folder}/staging/account_changes_{p}.parquet", f"{live}/in/account_changes_{p}.parquet")

    for p in range(PARTS // 2):
        copy(p)
    stream = stream_table(spark, f"{live}/in", "account_changes", max_files_per_trigger=1)
    streams.run(start(stream, store, checkpoint))
    for p in range(PARTS // 2, PARTS):
        copy(p)
    restarted = TableStore(spark, f"{live}/store")
    stream = stream_table(spark, f"{live}/in", "account_changes", max_files_per_trigger=1)
    streams.run(start(stream, restarted, checkpoint))
    return restarted, log


def _same(a, b):
    ra, rb = a.collect(), b.collect()
    assert as_multiset(ra) == as_multiset(rb), diff(ra, rb)


def test_dedup_equals_distinct_log(spark, split_log):
    store, log = _run_in_two_steps(spark, split_log, streams.start_dedup)
    _same(store.read("changes"), log.dropDuplicates(["change_lsn"]))
    assert len(store.tags("changes")) == PARTS


def test_daily_counts_equal_batch(spark, split_log):
    store, log = _run_in_two_steps(spark, split_log, streams.start_daily_counts)
    changes = log.dropDuplicates(["change_lsn"]).where(F.col("updated_dttm").isNotNull())
    expected = changes.groupBy(F.to_date("updated_dttm").alias("change_day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("operation_type") == "I").alias("inserts"),
        F.count_if(F.col("operation_type") == "U").alias("updates"),
        F.count_if(F.col("operation_type") == "D").alias("deletes"),
    )
    _same(store.read("daily_counts"), expected)


def test_current_state_equals_batch(spark, split_log):
    store, log = _run_in_two_steps(spark, split_log, streams.start_current_state)
    _same(visible_rows(store.read("state")), latest_state(log))


def test_event_time_history_equals_batch(spark, split_log):
    store, log = _run_in_two_steps(spark, split_log, streams.start_history_refresh)
    _same(store.read("history"), event_time_history(log).select(*HISTORY_COLUMNS))
    history = event_time_history(log)
    for name, report in (("operation_totals", operation_totals), ("status_ratios", status_ratios)):
        _same(store.read(name), report(history))
    live = latest_state(log)
    _same(store.read("current_versions").select("id"), live.select("id"))
    assert store.read("daily_operations").agg(F.sum("full_that_day_operations")).first()[0] == history.count()
    assert len(store.tags("history")) == len(store.tags("current_versions")) == PARTS


def test_load_time_stream_replays_nothing(spark, split_log):
    store, log = _run_in_two_steps(spark, split_log, streams.start_load_time_history)
    history = store.read("history")
    distinct_rows = log.select("id", "change_lsn").distinct().count()
    assert history.select("id", "change_lsn").distinct().count() == distinct_rows
    loads = history.where("id is not null").groupBy("id", "hash").agg(F.count_distinct("load_dttm").alias("n"))
    assert loads.where("n > 1").count() == 0


def test_closed_windows_equal_batch_counts(spark, tables):
    """All changes in one batch, so none is late: every window that ended an hour before the last change is counted in full."""
    folder = tempfile.mkdtemp(prefix="windows-")
    streams.run(streams.start_windowed_counts(stream_table(spark, tables["odd"], "account_changes"), f"{folder}/out", f"{folder}/checkpoint"))
    log = read_table(spark, tables["odd"], "account_changes").where(F.col("updated_dttm").isNotNull()).dropDuplicates(["change_lsn"])
    end = log.agg(F.max("updated_dttm") - F.expr("interval 1 hour")).first()[0]
    op = F.col("operation_type")
    expected = log.groupBy(F.window("updated_dttm", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("changes"), *[F.count_if(op == o).alias(o) for o in "IUD"]
    ).where(F.col("w.end") <= F.lit(end)).select("w.start", "w.end", "changes", "I", "U", "D")
    assert expected.count() > 10
    _same(spark.read.parquet(f"{folder}/out"), expected)
