"""Streaming jobs over the change log and the contacts, each taking (spark,
root) where ``root`` is the folder holding the input tables.

Each job runs once over what is available and returns the table it
maintains.  The same code runs every ten minutes when the starting functions
in ``ledgerloom.streaming`` are called with ``once=False``.

``state`` is the folder that keeps a job's checkpoint and tables.  Called
again with the same one, the job goes on where it stopped and reads only what
is new.  Without it, the job starts afresh in a new folder under the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.contacts import contact_owners, select_individuals
from ledgerloom.operators.merge import visible_rows
from ledgerloom.plans.mart import MART_AS_OF
from ledgerloom.session import new_workspace, prepare
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_table, stream_table
from ledgerloom.streaming import changes as streams
from ledgerloom.streaming.phone_mart import current_mart, start_phone_mart
from ledgerloom.streaming.reports import REPORT_COLUMNS, start_reports


def _setup(spark: SparkSession, root: str, job: str, state: str | None,
           table: str = "account_changes") -> tuple[DataFrame, TableStore, str]:
    prepare(spark)
    workspace = state or new_workspace(spark, job)
    return stream_table(spark, root, table), TableStore(spark, workspace), workspace


def stream_dedup_changes(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    log, store, ws = _setup(spark, root, "stream_dedup", state)
    streams.run(streams.start_dedup(log, store, f"{ws}/_checkpoint"))
    return store.read("changes")


def stream_daily_operation_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    log, store, ws = _setup(spark, root, "stream_daily_counts", state)
    streams.run(streams.start_daily_counts(log, store, f"{ws}/_checkpoint"))
    return store.read("daily_counts")


def stream_current_state(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    log, store, ws = _setup(spark, root, "stream_current_state", state)
    streams.run(streams.start_current_state(log, store, f"{ws}/_checkpoint"))
    return visible_rows(store.read("state"))


def stream_history_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    log, store, ws = _setup(spark, root, "stream_history", state)
    streams.run(streams.start_history_refresh(log, store, f"{ws}/_checkpoint"))
    return store.read("history")


def stream_history_load_time_mode(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    log, store, ws = _setup(spark, root, "stream_load_time_history", state)
    streams.run(streams.start_load_time_history(log, store, f"{ws}/_checkpoint"))
    return store.read("history")


def stream_watermarked_operation_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    log, _, ws = _setup(spark, root, "stream_windowed_counts", state)
    streams.run(streams.start_windowed_counts(log, f"{ws}/windowed_counts", f"{ws}/_checkpoint"))
    return spark.read.parquet(f"{ws}/windowed_counts")


def stream_phone_mart(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The phone mart, kept current from contacts as they arrive."""
    contacts, store, ws = _setup(spark, root, "stream_phone_mart", state, "counterparty_contact")
    parties, types, bridge = (
        read_table(spark, root, t) for t in ("counterparty", "dict_counterparty_type_cd", "counterparty_x_uniq_counterparty")
    )
    owners = contact_owners(select_individuals(parties, types), bridge, MART_AS_OF)
    streams.run(start_phone_mart(contacts, owners, store, f"{ws}/_checkpoint", MART_AS_OF))
    return current_mart(store)


def stream_warehouse_reports(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Versions per creation day, kept current with the reports that follow from them."""
    log, store, ws = _setup(spark, root, "stream_reports", state)
    streams.run(start_reports(log, store, f"{ws}/_checkpoint"))
    return store.read("daily_versions").select(*REPORT_COLUMNS)
