"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# "Still open" markers of the warehouse: open-ended validity dates and
# timestamps, and the close date of an account that is still open.
OPEN_DATE = _dt.date(2999, 12, 31)
OPEN_TIMESTAMP = _dt.datetime(2999, 12, 31, 23, 59, 59)
OPEN_CLOSE_DATE = _dt.date(2999, 1, 1)

# Stand-ins the change hash uses for NULL text and NULL times.
HASH_NULL_TEXT = "#$%^&"
HASH_NULL_TIME = _dt.datetime(1990, 1, 1, 0, 0, 0)

# What the hash of a change is made of, in this order.
HASHED_COLUMNS = ("status_nm", "create_dttm", "update_dttm", "operation_type", "updated_dttm")

# Operation codes of the change log, in the order they are applied when
# several changes of one account share a capture time.
OPERATIONS = ("I", "U", "D")


def utc_ts(value: _dt.datetime) -> Column:
    """A timestamp literal read as UTC wall-clock time (session zone is UTC)."""
    return F.lit(value).cast("timestamp")


def epoch_text(ts: Column) -> Column:
    """Seconds since 1970-01-01 UTC as plain decimal text.

    The integer part, then a point and the microseconds without trailing
    zeros; no point for whole seconds.  1683280800.12 stays 1683280800.12.
    Integer arithmetic on the microseconds, no decimals or regular
    expressions, since it runs three times per change.
    """
    micros = F.unix_micros(ts)
    fraction = F.pmod(micros, F.lit(1000000))
    seconds = ((micros - fraction) / F.lit(1000000)).cast("long")
    digits = F.rtrim(F.lpad(fraction.cast("string"), 6, "0"), F.lit("0"))
    return F.concat(seconds.cast("string"), F.when(fraction == 0, F.lit("")).otherwise(F.concat(F.lit("."), digits)))


def change_hash(status: Column, created: Column, updated: Column, operation: Column,
                captured: Column) -> Column:
    """Lower-case hex SHA-256 of a change's content, without its id.

    The text hashed is the status, three epochs and the operation, joined
    with no separator; NULL text and NULL times get fixed stand-ins.
    """
    null_time = utc_ts(HASH_NULL_TIME)
    return F.sha2(
        F.concat(
            F.coalesce(status, F.lit(HASH_NULL_TEXT)),
            epoch_text(F.coalesce(created, null_time)),
            epoch_text(F.coalesce(updated, null_time)),
            F.coalesce(operation, F.lit(HASH_NULL_TEXT)),
            epoch_text(F.coalesce(captured, null_time)),
        ),
        256,
    )


def operation_rank(operation: Column) -> Column:
    """0 for inserts, 1 for updates, 2 for deletes, NULL for anything else."""
    return (
        F.when(operation == "I", 0)
        .when(operation == "U", 1)
        .when(operation == "D", 2)
    )


def is_operation(operation: Column, code: str) -> Column:
    """True only when the operation is exactly ``code`` (NULL counts as false)."""
    return F.coalesce(operation == code, F.lit(False))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a bigint; 0 over no rows."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp (the session zone is UTC)."""
    return F.to_date(ts)


def wall_clock(ts: Column) -> Column:
    """A zoned timestamp as its UTC wall-clock value without zone."""
    return ts.cast("timestamp_ntz")


def date_key(day: Column) -> Column:
    """A date as the integer yyyymmdd, for example 20230505."""
    return F.date_format(day, "yyyyMMdd").cast("int")


def iso_weekday(day: Column) -> Column:
    """ISO weekday: Monday 1 to Sunday 7."""
    return (F.weekday(day) + 1).cast("int")


def valid_on(from_col: Column, to_col: Column, day) -> Column:
    """Half-open date validity: from <= day < to.  A NULL end is never valid."""
    d = F.lit(day) if not isinstance(day, Column) else day
    return (from_col <= d) & (to_col > d)


def current_at(from_col: Column, to_col: Column, as_of: _dt.datetime) -> Column:
    """Validity of date versions at an instant, dates promoted to midnight:
    from < as_of and to >= as_of.  A NULL end is never current."""
    instant = F.lit(as_of).cast("timestamp_ntz")
    return (from_col.cast("timestamp_ntz") < instant) & (to_col.cast("timestamp_ntz") >= instant)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, microseconds included."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0 (NULL included)."""
    return F.when(cond, 1).otherwise(0)


def key_bucket(key: Column, buckets: int) -> Column:
    """A stable hash bucket 0..buckets-1 of a key, for bucketed tables."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
