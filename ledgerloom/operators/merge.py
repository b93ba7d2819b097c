"""Merging changes into a source-state table: inserts, updates and deletes
applied by account id.

The state keeps, per account, the last change applied and its event-order
key, and keeps deletions as tombstones.  Merging takes, per account, the
latest change in event order among the state and the new changes, so a
late change never overwrites a later one, a repeated change has no effect,
and merging batches in any order gives the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.changes import orderable_changes

STATE_COLUMNS = (
    "id", "status_nm", "create_dttm", "update_dttm", "deleted",
    "updated_dttm", "op_rank", "hash", "change_lsn",
)
SOURCE_COLUMNS = ("id", "status_nm", "create_dttm", "update_dttm")


def changes_as_state(changes: DataFrame) -> DataFrame:
    """Orderable changes in the state's shape (times as UTC wall-clock)."""
    return orderable_changes(changes).select(
        "id",
        "status_nm",
        F.col("create_dttm").cast("timestamp_ntz").alias("create_dttm"),
        F.col("update_dttm").cast("timestamp_ntz").alias("update_dttm"),
        (F.col("operation_type") == "D").alias("deleted"),
        "updated_dttm",
        F.col("_op_rank").alias("op_rank"),
        "hash",
        "change_lsn",
    )


def merge_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The state after applying ``changes``: per account, the latest change
    in event order wins.  A grouped aggregate, combined map-side, so one
    busy account does not end up whole in one task."""
    incoming = changes_as_state(changes)
    candidates = incoming if state is None else state.select(*STATE_COLUMNS).unionByName(incoming)
    order_key = F.struct("updated_dttm", "op_rank", "hash", "change_lsn")
    winners = candidates.groupBy("id").agg(F.max_by(F.struct(*STATE_COLUMNS), order_key).alias("w"))
    return winners.select("w.*")


def visible_rows(state: DataFrame) -> DataFrame:
    """The source table the state describes: live accounts only."""
    return state.where(~F.col("deleted")).select(*SOURCE_COLUMNS)
