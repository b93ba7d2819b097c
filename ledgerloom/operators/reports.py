"""Reports over the account history: current rows, operation totals, daily
operations, status ratios and reopened accounts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import count_where, utc_day, utc_ts, wall_clock
from ledgerloom.operators.sequence import join_on_keys

# Statuses whose share of opened rows the ratio report gives, in column order.
RATIO_STATUSES = ("blocked", "arrested", "reserved", "closed")


def current_versions(history: DataFrame, as_of: _dt.datetime, include_deleted: bool = True) -> DataFrame:
    """History rows still valid at ``as_of`` (valid_to later than it), times
    as UTC wall-clock values.  Tombstones stay unless ``include_deleted`` is off."""
    rows = history.where(F.col("valid_to_dttm") > utc_ts(as_of))
    if not include_deleted:
        rows = rows.where(F.col("deleted_flg").isNull())
    return rows.select(
        "id",
        "status_nm",
        wall_clock(F.col("create_dttm")).alias("create_dttm"),
        wall_clock(F.col("update_dttm")).alias("update_dttm"),
        "operation_type",
        wall_clock(F.col("load_dttm")).alias("load_dttm"),
        "hash",
        wall_clock(F.col("valid_from_dttm")).alias("valid_from_dttm"),
        wall_clock(F.col("valid_to_dttm")).alias("valid_to_dttm"),
        "change_lsn",
        wall_clock(F.col("updated_dttm")).alias("updated_dttm"),
    )


def operation_totals(history: DataFrame) -> DataFrame:
    """One row: insert, update and delete rows over the whole history."""
    op = F.col("operation_type")
    return history.agg(
        count_where(op == "I").alias("insert_counts"),
        count_where(op == "U").alias("update_counts"),
        count_where(op == "D").alias("delete_counts"),
    )


def daily_operations(history: DataFrame, calendar: DataFrame, column: str = "create_dttm") -> DataFrame:
    """Per calendar day: day attributes and the history rows whose ``column``
    falls on that UTC day, all and per operation, zero-filled.

    The counts are one grouped aggregate (combined map-side), joined to the
    calendar on the day.
    """
    op = F.col("operation_type")
    counts = (
        history.where(F.col(column).isNotNull())
        .groupBy(utc_day(F.col(column)).alias("date_actual"))
        .agg(
            F.count(F.lit(1)).alias("full_that_day_operations"),
            count_where(op == "I").alias("insert_that_day_counts"),
            count_where(op == "U").alias("update_that_day_counts"),
            count_where(op == "D").alias("delete_that_day_counts"),
        )
    )
    metrics = ["full_that_day_operations", "insert_that_day_counts", "update_that_day_counts",
               "delete_that_day_counts"]
    joined = calendar.join(counts, "date_actual", "left")
    return joined.select(
        "date_key",
        "date_actual",
        "is_holiday",
        "is_weekday",
        "day_of_month",
        "day_of_week",
        F.date_format("date_actual", "EEEE").alias("day_of_week_nm"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics],
    )


def percent_of(part: str, whole: str) -> Column:
    """100 * part / whole rounded half away from zero to 3 decimals, exactly,
    in integer arithmetic, as decimal(12,3); NULL when whole is 0.
    ``part`` and ``whole`` name non-negative count columns."""
    thousandths = F.expr(f"({part} * 200000 + {whole}) div ({whole} * 2)")
    exact = (thousandths.cast("decimal(20,0)") / F.lit(1000)).cast("decimal(12,3)")
    return F.when(F.col(whole) > 0, exact)


def status_ratios(history: DataFrame) -> DataFrame:
    """One row: blocked, arrested, reserved and closed rows as percentages of
    opened rows, and the opened rows of accounts that also have a closed row.

    One aggregate per account (combined map-side, so a hot account costs
    nothing extra), then one global aggregate.
    """
    status = F.col("status_nm")
    per_account = history.groupBy("id").agg(
        count_where(status == "opened").alias("opened"),
        *[count_where(status == s).alias(s) for s in RATIO_STATUSES],
    )
    totals = per_account.agg(
        F.coalesce(F.sum("opened"), F.lit(0)).alias("opened"),
        *[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in RATIO_STATUSES],
        F.coalesce(F.sum(F.when(F.col("closed") > 0, F.col("opened"))), F.lit(0)).alias("reopened"),
    )
    return totals.select(
        *[percent_of(s, "opened").alias(f"percentage_{s}") for s in RATIO_STATUSES],
        F.col("reopened").cast("bigint").alias("reopened_account"),
    )


def reopened_accounts_ordered(history: DataFrame) -> DataFrame:
    """One row: opened rows that follow an earlier closed row of their account.

    The first closed time per account is a grouped aggregate; the opened
    rows join it on the account, which adaptive execution can split when
    one account is hot.
    """
    first_closed = (
        history.where((F.col("status_nm") == "closed") & F.col("updated_dttm").isNotNull())
        .groupBy("id").agg(F.min("updated_dttm").alias("first_closed"))
    )
    opened = history.where(F.col("status_nm") == "opened").select("id", "updated_dttm")
    joined = join_on_keys(opened, first_closed, ["id"], ["first_closed"], how="inner")
    return joined.agg(count_where(F.col("updated_dttm") > F.col("first_closed")).alias("reopened_account"))
