"""Jobs over the account change log, each taking (spark, root) where ``root``
is the folder holding the input tables.

Jobs that publish a table commit it to a fresh store under the session's
shared folder and return the committed table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import utc_ts, wall_clock
from ledgerloom.operators import activity
from ledgerloom.operators.changes import (
    HISTORY_COLUMNS,
    compact_log,
    distinct_changes,
    event_time_history as build_event_time_history,
    rejected_changes,
)
from ledgerloom.operators.history import (
    DELTA_COLUMNS,
    LOAD_HISTORY_COLUMNS,
    calendar_dimension as build_calendar,
    detect_delta as find_delta,
    open_versions,
    stage_changes as build_stage,
)
from ledgerloom.operators.merge import merge_changes, visible_rows
from ledgerloom.operators.overlaps import overlapping_pairs
from ledgerloom.operators.quality import require_clean_key
from ledgerloom.operators.reports import (
    daily_operations as build_daily_operations,
    operation_totals as build_operation_totals,
    reopened_accounts_ordered as build_reopened_ordered,
    status_ratios as build_status_ratios,
)
from ledgerloom.plans.warehouse import incremental_refresh, refresh_warehouse
from ledgerloom.session import new_workspace, prepare
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_table

# The instant a full refresh and the event-time reports are computed at.
REFRESH_AS_OF = _dt.datetime(2024, 4, 1, 0, 0, 0)
# Cuts of the four scheduled runs of the incremental refresh.
INCREMENTAL_CUTS = (
    _dt.datetime(2024, 1, 15),
    _dt.datetime(2024, 2, 1),
    _dt.datetime(2024, 3, 1),
    _dt.datetime(2024, 4, 1),
)
# History cut that the delta reports compare the whole stage against.
DELTA_HISTORY_CUT = _dt.datetime(2024, 3, 1)
# Changes before this instant are compacted.
COMPACT_BEFORE = _dt.datetime(2024, 3, 1)
# Days whose end-of-day status counts are reported.
STATUS_DAYS = (_dt.date(2024, 1, 1), _dt.date(2024, 3, 31))


def _log(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "account_changes")


def _store(spark: SparkSession, job: str, state: str | None = None) -> TableStore:
    return TableStore(spark, state or new_workspace(spark, job))


def _publish(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """Replace table ``job`` in a fresh store and return the committed table."""
    return _store(spark, job).replace(job, df)


def _initial_history(log: DataFrame, as_of: _dt.datetime = REFRESH_AS_OF) -> DataFrame:
    """The history one refresh builds from an empty warehouse: every staged
    row becomes an open version loaded at ``as_of``."""
    return open_versions(find_delta(build_stage(log), None, as_of), as_of)


# --- load-time warehouse -------------------------------------------------


def stage_changes(spark: SparkSession, root: str) -> DataFrame:
    """The whole change log with each row's content hash, as the new stage."""
    return _publish(spark, "stage", build_stage(_log(spark, root)))


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One full refresh from an empty warehouse; returns the committed history."""
    log = _log(spark, root)
    history = refresh_warehouse(_store(spark, "warehouse_refresh"), log, REFRESH_AS_OF)
    return history.select(*LOAD_HISTORY_COLUMNS)


def _incremental_store(spark: SparkSession, root: str, state: str | None = None) -> TableStore:
    store = _store(spark, "warehouse_incremental_refresh", state)
    incremental_refresh(store, _log(spark, root), INCREMENTAL_CUTS)
    return store


def warehouse_incremental_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Four scheduled refreshes; returns the history after the last.

    ``state`` is the folder that keeps the warehouse.  Called again with the
    same one, the job does only the refreshes that are not finished there."""
    return _incremental_store(spark, root, state).read("history").select(*LOAD_HISTORY_COLUMNS)


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The current-rows report the last scheduled refresh published."""
    return _incremental_store(spark, root).read("current_versions").drop("updated_dttm")


def refresh_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each step of each scheduled refresh touched."""
    return _incremental_store(spark, root).read("row_counts")


def history_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose load-time versions overlap after the scheduled refreshes."""
    history = _incremental_store(spark, root).read("history")
    return overlapping_pairs(history, ["id"], "valid_from_dttm", "valid_to_dttm", bucket="day").select(
        "id", "overlapping_pairs", "versions"
    )


def operation_totals(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "operation_totals", build_operation_totals(_initial_history(_log(spark, root))))


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    calendar = build_calendar(_initial_history(_log(spark, root)))
    store = _store(spark, "calendar")
    with store.load():  # committed only if the check passes
        published = store.replace("calendar", calendar)
        require_clean_key(published, ["date_key"], "calendar")
    return published


def daily_operations(spark: SparkSession, root: str) -> DataFrame:
    history = _initial_history(_log(spark, root))
    report = build_daily_operations(history, build_calendar(history))
    return _publish(spark, "daily_operations", report)


def daily_operations_by_change_day(spark: SparkSession, root: str) -> DataFrame:
    history = _initial_history(_log(spark, root))
    report = build_daily_operations(history, build_calendar(history, "updated_dttm"), "updated_dttm")
    return _publish(spark, "daily_operations_by_change_day", report)


def status_ratios(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "status_ratios", build_status_ratios(_initial_history(_log(spark, root))))


def reopened_accounts_ordered(spark: SparkSession, root: str) -> DataFrame:
    return build_reopened_ordered(_initial_history(_log(spark, root)))



def _delta_report(spark: SparkSession, root: str, match: str) -> DataFrame:
    log = _log(spark, root)
    prior = _initial_history(log.where(F.col("updated_dttm") < utc_ts(DELTA_HISTORY_CUT)))
    delta = find_delta(build_stage(log), prior, REFRESH_AS_OF, match)
    return _store(spark, "delta").replace("delta", delta.select(*DELTA_COLUMNS))


def detect_delta(spark: SparkSession, root: str) -> DataFrame:
    """Stage rows not in the March history by the id-and-any-hash test."""
    return _delta_report(spark, root, "any_hash")


def detect_delta_pair(spark: SparkSession, root: str) -> DataFrame:
    """Stage rows not in the March history by the same-row id-and-hash test."""
    return _delta_report(spark, root, "pair")


# --- event-time history and source state ---------------------------------


def event_time_history(spark: SparkSession, root: str) -> DataFrame:
    """Event-time history; changes it cannot place go to a quarantine table."""
    log = _log(spark, root)
    store = _store(spark, "event_time_history")
    store.replace("quarantine", rejected_changes(log))
    return store.replace("history", build_event_time_history(log).select(*HISTORY_COLUMNS))


def current_versions_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each live account's version valid at the report instant."""
    t = utc_ts(REFRESH_AS_OF)
    history = build_event_time_history(_log(spark, root))
    current = history.where(
        (F.col("valid_from_dttm") <= t) & (F.col("valid_to_dttm") > t) & (F.col("operation_type") != "D")
    )
    return current.select(
        "id", "status_nm",
        wall_clock(F.col("create_dttm")).alias("create_dttm"),
        wall_clock(F.col("update_dttm")).alias("update_dttm"),
        "operation_type", "hash",
        wall_clock(F.col("valid_from_dttm")).alias("valid_from_dttm"),
        wall_clock(F.col("valid_to_dttm")).alias("valid_to_dttm"),
        "change_lsn",
    )


def apply_source_changes(spark: SparkSession, root: str) -> DataFrame:
    """The source account table rebuilt by merging the log into an empty target."""
    log = _log(spark, root).where(F.col("updated_dttm") <= utc_ts(REFRESH_AS_OF))
    store = _store(spark, "source_accounts")
    target = store.replace("accounts", merge_changes(None, log))
    return visible_rows(target)


def compact_change_log(spark: SparkSession, root: str) -> DataFrame:
    """The log with one insert per account in place of all changes before the
    cut.  What is left out or altered is kept, as it was, in an archive table."""
    log = _log(spark, root)
    store = _store(spark, "compact_log")
    compacted = store.replace("changes", compact_log(log, utc_ts(COMPACT_BEFORE)))
    same = compacted.select(F.col("change_lsn").alias("lsn"), F.col("operation_type").alias("op"))
    unchanged = (F.col("change_lsn") == F.col("lsn")) & F.col("operation_type").eqNullSafe(F.col("op"))
    store.replace("archive", distinct_changes(log).join(same, unchanged, "left_anti"))
    return compacted


def account_lifecycle_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.lifecycle_summary(_log(spark, root))


def account_status_durations(spark: SparkSession, root: str) -> DataFrame:
    return activity.status_durations(_log(spark, root), REFRESH_AS_OF)


def daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_status_counts(_log(spark, root), *STATUS_DAYS)


def id_reuse_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.id_reuse(_log(spark, root))


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.status_transitions(_log(spark, root))


def approx_change_interval_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return activity.change_interval_quantiles(_log(spark, root))


def approx_distinct_accounts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_accounts_per_day(_log(spark, root))


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.late_changes(_log(spark, root))


def replayed_change_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.replayed_changes(_log(spark, root))


def hash_collision_report(spark: SparkSession, root: str) -> DataFrame:
    return activity.hash_collisions(_log(spark, root))


def hourly_operation_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.hourly_operations(_log(spark, root))


def weekday_operation_profile(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekday_profile(_log(spark, root))


def validate_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Rule breaks per change; clean changes and quarantined ones are written
    as separate tables, with the count per rule."""
    log = _log(spark, root)
    store = _store(spark, "validated_changes")
    breaks = store.replace("quarantine", activity.change_rule_breaks(log))
    broken = breaks.select("change_lsn").distinct()
    store.replace("clean_log", distinct_changes(log).join(broken, "change_lsn", "left_anti"))
    store.replace("rule_counts", breaks.groupBy("rule").agg(F.count(F.lit(1)).alias("changes")))
    return breaks
