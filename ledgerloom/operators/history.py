"""Load-time warehouse steps: stage, delta, close, open, and the calendar.

This is the warehouse's scheduled mode.  Each run stages the change log
with its content hash, keeps the stage rows not yet loaded (the delta),
closes the versions of accounts the delta updates or deletes one second
before the run's time, and appends the delta as versions valid from the
run's time.  Validity is load time, not capture time; see
:mod:`ledgerloom.operators.changes` for the event-time history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import (
    HASHED_COLUMNS,
    OPEN_TIMESTAMP,
    change_hash,
    date_key,
    iso_weekday,
    utc_day,
    utc_ts,
)
from ledgerloom.operators.changes import LOG_COLUMNS, with_hash
from ledgerloom.operators.sequence import join_on_keys

STAGE_COLUMNS = (*LOG_COLUMNS, "hash")
DELTA_COLUMNS = (*STAGE_COLUMNS, "load_dttm")
LOAD_HISTORY_COLUMNS = (
    *STAGE_COLUMNS, "load_dttm", "valid_from_dttm", "valid_to_dttm", "deleted_flg", "deleted_dttm",
)
CALENDAR_COLUMNS = (
    "date_key", "date_actual", "year", "quarter", "month", "week", "day_of_month",
    "day_of_week", "is_weekday", "is_holiday", "fiscal_year",
)


def stage_changes(log: DataFrame) -> DataFrame:
    """Every log row, repeats included, with its content hash."""
    return with_hash(log).select(*STAGE_COLUMNS)


def dealt_by_hash(changes: DataFrame) -> DataFrame:
    """``changes`` shuffled by their hash, but without it: it is most of a row
    and follows from the rest, so it is computed again on arrival."""
    content = F.coalesce(change_hash(*map(F.col, HASHED_COLUMNS)), F.lit(""))  # never NULL, and so joins need no filter for that
    return changes.drop("hash").repartition(content).withColumn("hash", content)


def detect_delta(stage: DataFrame, history: DataFrame | None, as_of: _dt.datetime,
                 match: str = "any_hash") -> DataFrame:
    """Stage rows not yet loaded into ``history``, stamped with ``load_dttm``.

    ``match="any_hash"`` treats a row as loaded when its id is anywhere in
    history and its hash is anywhere in history, not necessarily on the same
    row (the scheduled warehouse's test).  ``match="pair"`` needs one history
    row with both, so a change whose hash another account already used is
    still new; streaming loads use it, since a micro-batch can split the
    changes of one transaction.
    """
    stamped = stage.withColumn("load_dttm", utc_ts(as_of))
    if history is None:
        return stamped.select(*DELTA_COLUMNS)
    if match == "pair":
        pairs = history.select("id", "hash").distinct()
        return stamped.join(pairs, ["id", "hash"], "left_anti").select(*DELTA_COLUMNS)
    if match != "any_hash":
        raise ValueError(f"unknown match {match!r}")
    # Nearly all loaded rows meet their own change in history, so only few are left
    # whose id must be looked up besides.  The ids are compared by a filter, not as
    # a key, so all three joins share one shuffle by hash.
    known = dealt_by_hash(history.select("id", *HASHED_COLUMNS)).select(F.col("id").alias("_known_id"), F.col("hash").alias("_known_hash"))
    same_hash = F.col("hash") == F.col("_known_hash")
    same_id = F.coalesce(F.col("id").bitwiseXOR(F.col("_known_id")) == 0, F.lit(False))
    others = dealt_by_hash(stamped).join(known, same_hash & same_id, "left_anti")
    new = others.join(known, same_hash & ~same_id, "left_anti")
    ids = history.select(F.col("id").alias("_known_id")).distinct()
    hash_of_another = others.join(known, same_hash & ~same_id, "left_semi").drop("hash").join(
        ids, F.col("id").eqNullSafe(F.col("_known_id")), "left_anti"
    )
    return new.unionByName(with_hash(hash_of_another)).select(*DELTA_COLUMNS)


def close_versions(history: DataFrame, delta: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Set ``valid_to_dttm`` to one second before ``as_of`` on every history
    row of an account that has an update or delete in the delta, already
    closed rows included.  Adds ``_closed`` marking the rows it set."""
    touched = (
        delta.where(F.col("operation_type").isin("U", "D"))
        .select("id").distinct().withColumn("_closed", F.lit(True))
    )
    marked = join_on_keys(history, touched, ["id"], ["_closed"])
    closed = F.coalesce(F.col("_closed"), F.lit(False))
    return marked.withColumn(
        "valid_to_dttm",
        F.when(closed, utc_ts(as_of) - F.expr("INTERVAL 1 SECOND")).otherwise(F.col("valid_to_dttm")),
    ).withColumn("_closed", closed)


def open_versions(delta: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Each delta row as a version from ``as_of`` to the open-ended sentinel.
    Deletions become tombstones with ``deleted_dttm`` = capture time."""
    is_delete = F.col("operation_type") == "D"
    return delta.select(
        *STAGE_COLUMNS,
        F.col("load_dttm"),
        utc_ts(as_of).alias("valid_from_dttm"),
        utc_ts(OPEN_TIMESTAMP).alias("valid_to_dttm"),
        F.when(is_delete, F.lit("Y")).alias("deleted_flg"),
        F.when(is_delete, F.col("updated_dttm")).alias("deleted_dttm"),
    )


def scd2_load(history: DataFrame | None, delta: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Close, then append: the history after one load, with ``_closed``."""
    opened = open_versions(delta, as_of).withColumn("_closed", F.lit(False))
    if history is None:
        return opened
    closed = close_versions(history.select(*LOAD_HISTORY_COLUMNS), delta, as_of)
    return closed.select(*LOAD_HISTORY_COLUMNS, "_closed").unionByName(opened)


def calendar_days(day: Column, frame: DataFrame) -> DataFrame:
    """One row per day from the first to the last non-NULL ``day`` in ``frame``;
    no rows when there is none."""
    bounds = frame.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_actual"))


def calendar_dimension(frame: DataFrame, column: str = "create_dttm") -> DataFrame:
    """Day calendar spanning the UTC days of ``column`` in ``frame``.

    ISO week and weekday; weekends are the holidays and the fiscal year is
    the calendar year.
    """
    days = calendar_days(utc_day(F.col(column)), frame)
    d = F.col("date_actual")
    dow = iso_weekday(d)
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        (dow <= 5).alias("is_weekday"),
        (dow >= 6).alias("is_holiday"),
        F.year(d).alias("fiscal_year"),
    )
