"""Structured Streaming jobs over the change log.

The log is read as a stream of Parquet files with its declared schema.
Each job keeps its progress in a checkpoint folder, so a restarted query
resumes after the last committed micro-batch.  Jobs that maintain a table
do it in ``foreachBatch`` against the committed table, and every such merge
is idempotent: ``foreachBatch`` may run a batch again after a failure, and
running it again changes nothing.

* Deduplication keeps the seen ``change_lsn`` values in the streaming state
  store, so the result is exact however late a copy arrives.
* Daily counts are a streaming aggregation in update mode; each batch's
  updated days replace their rows in the day table.
* The current source state is merged per batch (latest change in event
  order wins), so late and repeated changes are harmless.
* The event-time history re-chains every version of the ids a batch
  touches, so a late change lands in order and its neighbours' ends move;
  only the history buckets holding those ids are rewritten.
* The load-time history applies the scheduled warehouse's load once per
  batch, matching on the (id, hash) pair since a batch may split a
  transaction.
* Watermarked ten-minute windows close after the watermark passes and drop
  changes that arrive later than that.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.columns import OPEN_TIMESTAMP, count_where, utc_day, utc_ts
from ledgerloom.operators.changes import HISTORY_COLUMNS, LOG_COLUMNS, event_time_history, orderable_changes
from ledgerloom.operators.history import calendar_dimension, stage_changes
from ledgerloom.operators.merge import merge_changes
from ledgerloom.operators.reports import daily_operations, operation_totals, status_ratios
from ledgerloom.plans.warehouse import load_history, refresh_reports
from ledgerloom.sources.store import BUCKETS, TableStore

# How often a continuously running job picks up new log files.
REFRESH_INTERVAL = "10 minutes"


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=REFRESH_INTERVAL)


def start_stream(writer, checkpoint: str, once: bool, name: str) -> StreamingQuery:
    """Start a query that keeps its progress in ``checkpoint``, over what is there or for good."""
    return _trigger(writer.option("checkpointLocation", checkpoint).queryName(name), once).start()


def run(query: StreamingQuery) -> None:
    """Wait for a query to finish and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def dedup_changes(log_stream: DataFrame, horizon: str | None = None) -> DataFrame:
    """Each change once.  Without ``horizon`` the state keeps every seen
    ``change_lsn`` (exact, however late a copy arrives); with one, copies
    are only matched within that event-time horizon and state is purged."""
    if horizon is None:
        return log_stream.dropDuplicates(["change_lsn"])
    return log_stream.withWatermark("updated_dttm", horizon).dropDuplicatesWithinWatermark(["change_lsn"])


def start_dedup(log_stream: DataFrame, store: TableStore, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append the deduplicated changes to the store's ``changes`` table.

    A batch is written with its batch id as the commit tag, and a batch
    already committed is skipped, so a replayed batch adds nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id}"
        if tag not in store.tags("changes"):
            with store.load(tag):
                store.append("changes", batch)

    return start_stream(dedup_changes(log_stream).writeStream.foreachBatch(write), checkpoint, once, "dedup_changes")


def daily_counts(log_stream: DataFrame) -> DataFrame:
    """Streaming counts of distinct changes per UTC capture day."""
    op = F.col("operation_type")
    changes = log_stream.dropDuplicates(["change_lsn"]).where(F.col("updated_dttm").isNotNull())
    return changes.groupBy(utc_day(F.col("updated_dttm")).alias("change_day")).agg(
        F.count(F.lit(1)).alias("changes"),
        count_where(op == "I").alias("inserts"),
        count_where(op == "U").alias("updates"),
        count_where(op == "D").alias("deletes"),
    )


def start_daily_counts(log_stream: DataFrame, store: TableStore, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """Upsert the days each batch updated into the store's ``daily_counts``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        if store.exists("daily_counts"):
            kept = store.read("daily_counts").join(batch.select("change_day"), "change_day", "left_anti")
            batch = kept.unionByName(batch)
        store.replace("daily_counts", batch)

    writer = daily_counts(log_stream).writeStream.outputMode("update").foreachBatch(upsert)
    return start_stream(writer, checkpoint, once, "daily_operation_counts")


def start_current_state(log_stream: DataFrame, store: TableStore, checkpoint: str,
                        once: bool = True) -> StreamingQuery:
    """Merge each batch into the store's ``state`` table (one row per id),
    rewriting only the buckets of the ids it holds."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        store.patch("state", merge_changes(store.read_touched("state", batch, "id"), batch), "id")

    return start_stream(log_stream.writeStream.foreachBatch(merge), checkpoint, once, "current_state")


def rechain(store: TableStore, batch: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Commit the event-time history after adding ``batch``, and return it.

    History is bucketed by account id.  Only the buckets holding an id of
    the batch are rebuilt, from their committed changes plus the batch,
    and every version of those ids is chained again; the other buckets
    stay as they are."""
    known = store.read_touched("history", orderable_changes(batch), "id")
    changes = batch.select(*LOG_COLUMNS)
    if known is not None:
        changes = known.select(*LOG_COLUMNS).unionByName(changes)
    return store.patch("history", event_time_history(changes).select(*HISTORY_COLUMNS), "id", buckets)


def start_history_refresh(log_stream: DataFrame, store: TableStore, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Keep the store's event-time ``history`` current and refresh the four
    reports with every batch: current versions, operation totals, daily
    operations and status ratios.  History and reports are committed together."""
    def refresh(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id}"
        if tag in store.tags("history"):
            return
        with store.load(tag):
            history = rechain(store, batch)
            store.replace("current_versions", history.where((F.col("valid_to_dttm") == utc_ts(OPEN_TIMESTAMP)) & (F.col("operation_type") != "D")))
            store.replace("operation_totals", operation_totals(history))
            calendar = calendar_dimension(history, "updated_dttm")
            store.replace("daily_operations", daily_operations(history, calendar, "updated_dttm"))
            store.replace("status_ratios", status_ratios(history))

    return start_stream(log_stream.writeStream.foreachBatch(refresh), checkpoint, once, "history_refresh")


def start_load_time_history(log_stream: DataFrame, store: TableStore, checkpoint: str, once: bool = True,
                            clock: Callable[[], _dt.datetime] | None = None) -> StreamingQuery:
    """Apply the scheduled warehouse's load-time history once per batch, at
    the batch's load time."""
    now = clock or (lambda: _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))

    def load(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id}"
        if tag in store.tags("history"):
            return
        as_of = now()
        with store.load(tag):
            load_history(store, stage_changes(batch), as_of, match="pair")
            refresh_reports(store, store.read("history"), as_of)

    return start_stream(log_stream.writeStream.foreachBatch(load), checkpoint, once, "load_time_history")


def windowed_counts(log_stream: DataFrame, delay: str = "1 hour", width: str = "10 minutes") -> DataFrame:
    """Ten-minute capture-time windows of distinct changes, closed once the
    watermark (latest capture time seen minus ``delay``) passes their end."""
    op = F.col("operation_type")
    timed = log_stream.where(F.col("updated_dttm").isNotNull()).withWatermark("updated_dttm", delay)
    changes = timed.dropDuplicatesWithinWatermark(["change_lsn"])
    counts = changes.groupBy(F.window("updated_dttm", width).alias("w")).agg(
        F.count(F.lit(1)).alias("changes"),
        count_where(op == "I").alias("inserts"),
        count_where(op == "U").alias("updates"),
        count_where(op == "D").alias("deletes"),
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "changes", "inserts", "updates", "deletes",
    )


def start_windowed_counts(log_stream: DataFrame, path: str, checkpoint: str, once: bool = True,
                          delay: str = "1 hour") -> StreamingQuery:
    """Append each closed window to a Parquet table at ``path``."""
    writer = windowed_counts(log_stream, delay).writeStream.outputMode("append").format("parquet").option("path", path)
    return start_stream(writer, checkpoint, once, "windowed_operation_counts")
