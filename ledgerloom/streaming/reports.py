"""The warehouse reports kept current from the change log as a stream, without
reading the history again.

Counts of versions only ever grow, so a batch adds its own.  Two figures can
change for versions counted earlier: opened versions become "reopened" once
their account has a closed one, and a version stops being the current one.
Both follow from a small summary per account and creation day.  A batch takes
back what its accounts counted before and adds what they count now, whatever
the order in which changes arrive.

Summaries are bucketed by account; a batch reads and rewrites only the buckets
of its accounts.  Summaries and reports are committed together, and a batch
that runs again after a restart is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.columns import count_where, utc_day
from ledgerloom.operators.changes import orderable_changes
from ledgerloom.operators.reports import RATIO_STATUSES, percent_of
from ledgerloom.session import materialize
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.changes import dedup_changes, start_stream

OPERATIONS = (("I", "inserts"), ("U", "updates"), ("D", "deletes"))
ADDED = ("versions", *(name for _, name in OPERATIONS), "opened", *RATIO_STATUSES)
REPORT_COLUMNS = ("create_day", *ADDED, "reopened", "current_versions")


def version_counts(changes: DataFrame) -> DataFrame:
    """Versions per creation day, all, per operation and per status."""
    return changes.groupBy("create_day").agg(
        F.count(F.lit(1)).alias("versions"), *[count_where(F.col("operation_type") == op).alias(name) for op, name in OPERATIONS],
        *[count_where(F.col("status_nm") == s).alias(s) for s in ("opened", *RATIO_STATUSES)],
    )


def account_summaries(changes: DataFrame) -> DataFrame:
    """Per account and creation day: opened and closed versions, and the last version in event order."""
    return changes.groupBy("id", "create_day").agg(
        count_where(F.col("status_nm") == "opened").alias("opened"), count_where(F.col("status_nm") == "closed").alias("closed"),
        F.max(F.struct("updated_dttm", "_op_rank", "hash", "change_lsn")).alias("last"),
    )


def _merged(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("id", "create_day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.max("last").alias("last"))


def _revised(summaries: DataFrame, sign: int) -> DataFrame:
    """What accounts count towards the figures that can change, times ``sign``."""
    account = Window.partitionBy("id")  # one row for each day on which the account was created
    reopened = F.when(F.sum("closed").over(account) > 0, F.col("opened")).otherwise(0)
    current = (F.col("last") == F.max("last").over(account)).cast("long")
    return summaries.select("create_day", (reopened * sign).alias("reopened"), (current * sign).alias("current_versions"))


def _sum_by_day(parts: DataFrame) -> DataFrame:
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return parts.groupBy("create_day").agg(*[total(c) for c in REPORT_COLUMNS[1:]])


def write_reports(store: TableStore, daily: DataFrame) -> None:
    """Replace the daily report and the two that follow from its sums:
    totals, current versions included, and status ratios."""
    daily = store.replace("daily_versions", daily)
    totals = daily.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in REPORT_COLUMNS[1:]])
    store.replace("version_totals", totals.select("versions", *[name for _, name in OPERATIONS], "current_versions"))
    shares: list[Column] = [percent_of(s, "opened").alias(f"percentage_{s}") for s in RATIO_STATUSES]
    store.replace("status_ratios", totals.select(*shares, F.col("reopened").alias("reopened_account")))


def start_reports(log_stream: DataFrame, store: TableStore, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the reports in ``store`` current from the change log."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id}"
        if tag in store.tags("daily_versions"):
            return
        day = utc_day(F.col("create_dttm")).alias("create_day")
        changes = materialize(
            orderable_changes(batch).select("id", "status_nm", "operation_type", "updated_dttm", "_op_rank", "hash", "change_lsn", day), "new-changes"
        )
        ids = changes.select("id").distinct()
        parts, summaries = version_counts(changes), account_summaries(changes)
        with store.load(tag):
            known = store.read_touched("accounts", changes, "id")
            if known is not None:
                parts = parts.unionByName(_revised(known.join(ids, "id", "left_semi"), -1), allowMissingColumns=True)
                summaries = known.unionByName(summaries)
            store.patch("accounts", _merged(summaries), "id")
            now = store.read_touched("accounts", changes, "id").join(ids, "id", "left_semi")
            parts = parts.unionByName(_revised(now, 1), allowMissingColumns=True)
            if store.exists("daily_versions"):
                parts = parts.unionByName(store.read("daily_versions"), allowMissingColumns=True)
            write_reports(store, _sum_by_day(parts))

    return start_stream(dedup_changes(log_stream).writeStream.foreachBatch(refresh), checkpoint, once, "warehouse_reports")
