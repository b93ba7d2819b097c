"""Warehouse refresh jobs in load-time mode.

One refresh stages the change log, finds the delta against the committed
history, commits the new history, rebuilds the calendar and replaces the
four reports.  Each table is committed to a :class:`TableStore`, so a
failed pass leaves the previous tables readable, and each table is read
back from its files, which also cuts the lineage between runs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, IntegerType, StringType, StructField, StructType, TimestampType

from ledgerloom.functions.columns import count_where, utc_ts
from ledgerloom.operators.history import (
    LOAD_HISTORY_COLUMNS,
    calendar_dimension,
    detect_delta,
    scd2_load,
    stage_changes,
)
from ledgerloom.operators.quality import require_clean_key
from ledgerloom.operators.reports import (
    current_versions,
    daily_operations,
    operation_totals,
    status_ratios,
)
from ledgerloom.sources.store import BUCKETS, TableStore, literal_rows

ROW_COUNT_SCHEMA = StructType(
    [
        StructField("run_no", IntegerType(), False),
        StructField("as_of", TimestampType(), False),
        StructField("step", StringType(), False),
        StructField("row_count", LongType(), True),
    ]
)


def refresh_reports(store: TableStore, history: DataFrame, as_of: _dt.datetime, tag: str = "") -> None:
    """Rebuild the calendar from history, then replace the four reports;
    all five are committed together."""
    with store.load(tag):
        calendar = store.replace("calendar", calendar_dimension(history))
        require_clean_key(calendar, ["date_key"], "calendar")
        store.replace("current_versions", current_versions(history, as_of))
        store.replace("operation_totals", operation_totals(history))
        store.replace("daily_operations", daily_operations(history, calendar))
        store.replace("status_ratios", status_ratios(history))


def load_history(store: TableStore, staged: DataFrame, as_of: _dt.datetime, match: str = "any_hash",
                 tag: str = "", run_no: int | None = None, buckets: int = BUCKETS) -> dict[str, int]:
    """Stage, delta and history steps of one refresh, committed together as
    one change with the run's row counts (when ``run_no`` is given);
    returns rows per step.

    History is bucketed by account id, and only the buckets holding an id of
    the delta are rewritten: their rows are closed where needed and the delta
    appended.  A match on the (id, hash) pair reads ids and hashes of the
    staged accounts' buckets only; ``any_hash`` asks whether a hash occurs
    anywhere, so it reads those of the whole history."""
    with store.load(tag):
        stage = store.replace("stage", staged)
        counts = {"stage": store.last_metrics["rows"]}
        if match == "pair":
            known = store.read_touched("history", stage, "id")
        else:
            known = store.read("history") if store.exists("history") else None
        delta = store.replace("delta", detect_delta(stage, known, as_of, match))
        counts["delta"] = store.last_metrics["rows"]
        store.patch(
            "history", scd2_load(store.read_touched("history", delta, "id"), delta, as_of), "id", buckets,
            observe=[count_where(F.col("_closed")).alias("closed")], columns=LOAD_HISTORY_COLUMNS,
        )
        counts["closed"] = store.last_metrics["closed"]
        counts["opened"] = counts["delta"]
        if run_no is not None:
            _record_counts(store, run_no, as_of, counts)
    return counts


def refresh_warehouse(store: TableStore, log: DataFrame, as_of: _dt.datetime, run_no: int = 1,
                      match: str = "any_hash") -> DataFrame:
    """One full pass over ``log`` at ``as_of``; returns the committed history."""
    load_history(store, stage_changes(log), as_of, match, tag=f"run={run_no}", run_no=run_no)
    history = store.read("history")
    refresh_reports(store, history, as_of, tag=f"run={run_no}")
    return history


def _record_counts(store: TableStore, run_no: int, as_of: _dt.datetime, counts: dict[str, int]) -> None:
    rows = [(run_no, as_of.replace(tzinfo=_dt.timezone.utc), step, counts[step])
            for step in ("stage", "delta", "closed", "opened")]
    store.append("row_counts", literal_rows(store.spark, rows, ROW_COUNT_SCHEMA))


def incremental_refresh(store: TableStore, log: DataFrame, cuts: Sequence[_dt.datetime],
                        match: str = "any_hash") -> DataFrame:
    """Run the refresh once per cut, in order; returns the final history.

    Run k stages the log rows captured before cut k; the last run stages
    every row, NULL capture times included.  Each run commits its history
    (tagged with the run) before the next starts, then refreshes the
    reports.  Calling again on the same store skips the runs already
    committed, so a restart after a failed run repeats only that run.
    """
    staged_all = stage_changes(log)
    for run_no, cut in enumerate(cuts, start=1):
        tag = f"run={run_no}"
        last = run_no == len(cuts)
        if tag not in store.tags("history"):
            staged = staged_all if last else staged_all.where(F.col("updated_dttm") < utc_ts(cut))
            load_history(store, staged, cut, match, tag=tag, run_no=run_no)
        if tag not in store.tags("status_ratios"):
            refresh_reports(store, store.read("history"), cut, tag=tag)
    return store.read("history")
