"""Change-log operators: deduplication, content hash, event order and the
event-time type-2 history.

The change log may deliver a change twice (same ``change_lsn``, identical
row) and may deliver a change after later changes of its account.  Event
order is a property of each change, not of its arrival: per account,
capture time, then insert before update before delete, then content hash,
then log position.  Everything built on that order is therefore independent
of how the log is read or batched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import (
    HASHED_COLUMNS,
    OPEN_TIMESTAMP,
    change_hash,
    operation_rank,
    utc_ts,
)
from ledgerloom.operators.sequence import neighbor, running_sum

LOG_COLUMNS = ("id", "status_nm", "create_dttm", "update_dttm", "operation_type", "updated_dttm", "change_lsn")
HISTORY_COLUMNS = (*LOG_COLUMNS, "hash", "valid_from_dttm", "valid_to_dttm", "deleted_flg", "deleted_dttm")

# The hash is most of a change's bytes and follows from the rest, so it is
# computed where the rows are needed instead of travelling with them.
HASH_LATE = {"hash": lambda: change_hash(*map(F.col, HASHED_COLUMNS))}

# Capture-time bucket that splits one account's changes over many tasks.
CAPTURE_BUCKET = "hour"


def distinct_changes(log: DataFrame) -> DataFrame:
    """One row per ``change_lsn``.  Repeated deliveries are identical rows,
    so a distinct over the log's columns removes them with a hash
    aggregate (all columns are grouping keys, no per-group buffers).

    The rows are dealt out first.  Hardly any are repeated, so an aggregate
    before that would hold all rows of a file split in one task's memory and
    save nothing."""
    return log.select(*LOG_COLUMNS).repartition("change_lsn").distinct()


def with_hash(log: DataFrame) -> DataFrame:
    """The log with its content hash (see :func:`change_hash`)."""
    return log.withColumn("hash", change_hash(*map(F.col, HASHED_COLUMNS)))


def rejection_reason() -> Column:
    """Why a change cannot be placed in event order, or NULL when it can."""
    return (
        F.when(F.col("updated_dttm").isNull(), F.lit("no_capture_time"))
        .when(operation_rank(F.col("operation_type")).isNull(), F.lit("bad_operation"))
    )


def orderable_changes(log: DataFrame) -> DataFrame:
    """Distinct changes that have a capture time and an I, U or D operation,
    with their hash and operation rank."""
    return (
        with_hash(distinct_changes(log))
        .where(rejection_reason().isNull())
        .withColumn("_op_rank", operation_rank(F.col("operation_type")))
    )


def rejected_changes(log: DataFrame) -> DataFrame:
    """Distinct changes left out of event order, with the reason."""
    return (
        with_hash(distinct_changes(log))
        .withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
    )


def event_order():
    """Ordering terms of event order within one account."""
    return [
        (F.col("updated_dttm"), False),
        (F.col("_op_rank"), False),
        (F.col("hash"), False),
        (F.col("change_lsn"), False),
    ]


def capture_bucket() -> Column:
    return F.date_trunc(CAPTURE_BUCKET, F.col("updated_dttm"))


def with_previous(changes: DataFrame, values: list[str], name: str = "prev") -> DataFrame:
    """Attach the previous change of the same account in event order."""
    return neighbor(changes, ["id"], event_order(), capture_bucket(), values, name, "previous", late=HASH_LATE)


def with_next(changes: DataFrame, values: list[str], name: str = "next") -> DataFrame:
    """Attach the next change of the same account in event order."""
    return neighbor(changes, ["id"], event_order(), capture_bucket(), values, name, "next", late=HASH_LATE)


def with_running_count(changes: DataFrame, cond: Column, name: str) -> DataFrame:
    """Attach how many earlier changes of the same account satisfy ``cond``."""
    return running_sum(
        changes, ["id"], event_order(), capture_bucket(),
        F.when(cond, 1).otherwise(0), name,
    )


def event_time_history(log: DataFrame) -> DataFrame:
    """Type-2 history in event-time mode.

    Each distinct orderable change is a version valid from its capture time
    until the next change of its account, or until the open-ended sentinel.
    Deletions are tombstones: ``deleted_flg`` 'Y' and ``deleted_dttm`` set.
    Besides the history columns it carries ``has_next``.
    """
    changes = with_next(orderable_changes(log), ["updated_dttm"])
    return changes.select(
        *LOG_COLUMNS,
        "hash",
        F.col("updated_dttm").alias("valid_from_dttm"),
        F.coalesce(F.col("next.updated_dttm"), utc_ts(OPEN_TIMESTAMP)).alias("valid_to_dttm"),
        F.when(F.col("operation_type") == "D", F.lit("Y")).alias("deleted_flg"),
        F.when(F.col("operation_type") == "D", F.col("updated_dttm")).alias("deleted_dttm"),
        F.col("next").isNotNull().alias("has_next"),
    )


def latest_state(log: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The source table rebuilt by applying the log up to ``as_of`` (inclusive).

    The last change of each account in event order wins; a deletion removes
    the account and a later insert brings it back.  A grouped aggregate, so
    a hot account is combined map-side.
    """
    changes = orderable_changes(log)
    if as_of is not None:
        changes = changes.where(F.col("updated_dttm") <= as_of)
    order_key = F.struct("updated_dttm", "_op_rank", "hash", "change_lsn")
    last = changes.groupBy("id").agg(
        F.max_by(F.struct("status_nm", "create_dttm", "update_dttm", "operation_type"), order_key).alias("s")
    )
    return last.where(F.col("s.operation_type") != "D").select(
        "id",
        F.col("s.status_nm").alias("status_nm"),
        F.col("s.create_dttm").cast("timestamp_ntz").alias("create_dttm"),
        F.col("s.update_dttm").cast("timestamp_ntz").alias("update_dttm"),
    )


def compact_log(log: DataFrame, before: Column) -> DataFrame:
    """A shorter log with the same accounts at any instant from ``before`` on:
    of each account's earlier changes only the last stays, as an insert,
    unless it is a deletion."""
    changes = orderable_changes(log)
    order_key = F.struct("updated_dttm", "_op_rank", "hash", "change_lsn")
    last = changes.where(F.col("updated_dttm") < before).groupBy("id").agg(F.max_by(F.struct(*LOG_COLUMNS), order_key).alias("s"))
    alive = last.where(F.col("s.operation_type") != "D").select("s.*").withColumn("operation_type", F.lit("I"))
    return changes.where(F.col("updated_dttm") >= before).select(*LOG_COLUMNS).unionByName(alive.select(*LOG_COLUMNS))
