"""Jobs over the periodic full snapshots of the account source, each taking
(spark, root) where ``root`` is the folder holding the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import snapshots as snap
from ledgerloom.session import new_workspace, prepare
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_table


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "account_snapshot")


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history from the snapshots alone, written as the history table."""
    store = TableStore(spark, new_workspace(spark, "snapshot_history"))
    return store.replace("history", snap.snapshot_history(_snapshots(spark, root)))


def snapshot_change_capture(spark: SparkSession, root: str) -> DataFrame:
    """Changes between consecutive snapshots, appended to a change log table."""
    store = TableStore(spark, new_workspace(spark, "snapshot_changes"))
    return store.append("change_log", snap.snapshot_changes(_snapshots(spark, root)))


def snapshot_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "account_changes")
    return snap.reconcile(_snapshots(spark, root), log)
