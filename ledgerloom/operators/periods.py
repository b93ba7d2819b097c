"""Joining and merging tables whose rows are valid for a period of dates.

Periods are half open, [start, end); a row with a NULL date or without any
date is never valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_DATE, LAST_DATE = "0001-01-01", "9999-12-31"


def periods_of(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the valid rows of a versioned table, with ``start`` and ``end``; repeated rows once."""
    start, end = F.col("effective_from_date").alias("start"), F.col("effective_to_date").alias("end")
    return df.select(*columns, start, end).where("start < end").distinct()


def with_gaps(versions: DataFrame, key: str) -> DataFrame:
    """``versions`` with a row of NULL values for each period in which a key
    that has versions has none, so that every date is covered."""
    values = [c for c in versions.columns if c not in (key, "start", "end")]
    before = Window.partitionBy(key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(before), F.lit(FIRST_DATE).cast("date"))
    between = versions.select(key, reached.alias("from"), F.col("start").alias("to"))
    after = versions.groupBy(key).agg(F.max("end").alias("from")).select(key, "from", F.lit(LAST_DATE).cast("date").alias("to"))
    nothing = [F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in values]
    gaps = between.union(after).where(F.col("from") < F.col("to"))
    return versions.unionByName(gaps.select(key, *nothing, F.col("from").alias("start"), F.col("to").alias("end")))


def join_periods(rows: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Left join of two tables with periods: each row is cut where its matches
    in ``versions`` change, and has NULL values where there is none."""
    other = with_gaps(versions, key).withColumnsRenamed({key: "_key", "start": "_start", "end": "_end"})
    overlap = (F.col(key) == F.col("_key")) & (F.col("start") < F.col("_end")) & (F.col("_start") < F.col("end"))
    return rows.join(other, overlap, "left").withColumns({
        "start": F.greatest("start", "_start"), "end": F.least("end", "_end"),  # both skip NULL
    }).drop("_key", "_start", "_end")


def merge_periods(rows: DataFrame) -> DataFrame:
    """One row for each combination of values and unbroken run of dates:
    periods that overlap or meet become one.  NULL equals NULL.

    The last row of each run, in order, knows the whole run.  So the rows are
    sorted once and need no aggregate, which would hold them in memory again."""
    values = [c for c in rows.columns if c not in ("start", "end")]
    in_order = Window.partitionBy(*values).orderBy("start", "end")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = rows.withColumns({"_new": F.coalesce(F.col("start") > reached, F.lit(True)), "_reached": F.max("end").over(so_far)})
    runs = runs.withColumns({
        "_begun": F.max(F.when(F.col("_new"), F.col("start"))).over(so_far), "_last": F.coalesce(F.lead("_new").over(in_order), F.lit(True)),
    })
    return runs.where("_last").select(*values, F.col("_begun").alias("start"), F.col("_reached").alias("end"))


def overlap_periods(rows: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Inner join of two tables with periods, each match for the time that both are valid."""
    other = versions.withColumnsRenamed({key: "_key", "start": "_start", "end": "_end"})
    both = (F.col(key) == F.col("_key")) & (F.col("start") < F.col("_end")) & (F.col("_start") < F.col("end"))
    return rows.join(other, both).withColumns({
        "start": F.greatest("start", "_start"), "end": F.least("end", "_end"),
    }).drop("_key", "_start", "_end")
