"""Counting overlapping intervals per key without pairing rows.

For non-empty half-open intervals, two rows fail to overlap exactly when one
ends at or before the other starts, and only one of the two orders can hold.
So per key::

    overlapping pairs = n * (n - 1) / 2  -  #{(i, j) : end_i <= start_j}

The second term is a running count: sort every start and end of the key
together (ends first on ties) and, at each start, count the ends seen so
far.  That is linear in the rows.  It is done for each stretch of time of a
key, so one key with a huge number of versions is still spread over many
tasks, and only the totals of the stretches are added up by key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _time_bucket(unit: str) -> Callable[[Column], Column]:
    if unit in ("month", "year"):
        return lambda c: F.trunc(c, unit)
    return lambda c: F.date_trunc(unit, c)


def overlapping_pairs(df: DataFrame, keys: Sequence[str], start: str, end: str, bucket: str = "day",
                      open_end=None) -> DataFrame:
    """Per key: ``overlapping_pairs`` (unordered pairs of rows whose non-empty
    [start, end) intervals intersect; repeated rows count separately) and
    ``versions`` (all rows of the key).  Keys without overlaps are left out.
    A NULL end is read as ``open_end`` when given; empty intervals overlap
    nothing.
    """
    end_col = F.coalesce(F.col(end), F.lit(open_end)) if open_end is not None else F.col(end)
    rows = df.select(*keys, F.col(start).alias("_s"), end_col.alias("_e"))
    events = F.when(F.col("_s") < F.col("_e"), F.array(
        F.struct(F.col("_e").alias("_at"), F.lit(0).alias("_kind")), F.struct(F.col("_s").alias("_at"), F.lit(1).alias("_kind"))
    )).otherwise(F.array(F.struct(F.lit(None).alias("_at"), F.lit(2).alias("_kind"))))  # an empty interval is counted only
    parts = [*keys, "_part"]
    times = (
        rows.select(*keys, F.inline(events)).withColumn("_part", _time_bucket(bucket)(F.col("_at"))).repartition(*parts)
        .groupBy(*parts, "_at", "_kind").agg(F.count(F.lit(1)).alias("_n"))
    )
    ends, starts = (F.when(F.col("_kind") == kind, F.col("_n")).otherwise(0) for kind in (0, 1))
    upto = Window.partitionBy(*parts).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_part = times.withColumn("_before", F.sum(ends).over(upto)).groupBy(*parts).agg(
        F.sum(ends).alias("_ends"), F.sum(starts).alias("_starts"), F.sum(starts * F.col("_before")).alias("_apart"),
        F.sum(F.when(F.col("_kind") > 0, F.col("_n")).otherwise(0)).alias("_versions"),
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_key = per_part.withColumn("_before", F.coalesce(F.sum("_ends").over(earlier), F.lit(0))).groupBy(*keys).agg(
        F.sum("_starts").alias("_n"), F.sum(F.col("_apart") + F.col("_starts") * F.col("_before")).alias("_apart"),
        F.sum("_versions").alias("versions"),
    )
    # halve the even one of n and n - 1 first: whole numbers stay exact
    all_pairs = F.expr("if(_n % 2 = 0, (_n div 2) * (_n - 1), _n * ((_n - 1) div 2))")
    return per_key.select(*keys, (all_pairs - F.col("_apart")).alias("overlapping_pairs"), "versions").where(F.col("overlapping_pairs") > 0)
