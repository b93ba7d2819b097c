"""Ordered operations within a key that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, and
adaptive execution cannot split a window.  The change log has a transit
account with a tenth of all rows, and a contact table has a placeholder
number shared by thousands of customers, so these operators split each key
into buckets that rise with the sort order (an hour of the capture time, a
month of a start date):

1. the window runs per (key, bucket), so a hot key spreads over many tasks;
2. a small summary per (key, bucket) holds the bucket's edge row or total,
   read off the same window (its last or first row);
3. a window over the summary, per key, carries values across buckets; it
   holds one row per bucket, so even the hottest key stays small there;
4. the summary joins back on (key, bucket).

The bucket must never decrease along the order.  Keys and buckets may be
NULL: each is wrapped in a struct, and structs compare NULL fields as
equal, so NULL is a group of its own while every join stays a plain
equi-join.  The window, the summary and the join all use the same two
struct columns, so the rows are shuffled once and the join reuses that
partitioning; only the small summary moves again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An ordering term: a column and whether its NULLs sort last.
OrderTerm = tuple[Column, bool]

_KEY = "_seq_key"
_BUCKET = "_seq_bucket"
_JOIN_KEY = "_join_key"


def _sort_exprs(order: Sequence[OrderTerm]) -> list[Column]:
    return [c.asc_nulls_last() if last else c.asc_nulls_first() for c, last in order]


def _order_key(order: Sequence[OrderTerm]) -> Column:
    """A struct that compares like ``order``, NULL placement included."""
    parts = []
    for i, (c, last) in enumerate(order):
        parts.append((c.isNull() if last else c.isNotNull()).alias(f"n{i}"))
        parts.append(c.alias(f"v{i}"))
    return F.struct(*parts)


def key_struct(keys: Sequence[str]) -> Column:
    """The key columns as one struct, equal when all fields are equal or both NULL."""
    return F.struct(*[F.col(k) for k in keys])


def join_on_keys(df: DataFrame, summary: DataFrame, keys: Sequence[str], cols: Sequence[str],
                 how: str = "left") -> DataFrame:
    """Join ``summary`` (one row per key) onto ``df``, adding ``cols``;
    NULL keys match NULL keys.

    The keys are compared where they are, so the rows of ``df`` are not
    shuffled with a second copy of them."""
    right = summary.select(*[F.col(k).alias(f"{_JOIN_KEY}_{i}") for i, k in enumerate(keys)], *cols)
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"{_JOIN_KEY}_{i}")) for i, k in enumerate(keys)))
    return df.join(right, same, how).select(*df.columns, *cols)


def _stage(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    return df.withColumn(_KEY, key_struct(keys)).withColumn(_BUCKET, F.struct(bucket.alias("b")))


def _bucket_sort(order: Sequence[OrderTerm]) -> Column:
    b = F.col(_BUCKET)["b"]
    return b.asc_nulls_last() if order[0][1] else b.asc_nulls_first()


def _join_back(staged: DataFrame, summary: DataFrame, cols: Sequence[str]) -> DataFrame:
    return staged.join(summary.select(_KEY, _BUCKET, *cols), [_KEY, _BUCKET], "left").drop(_KEY, _BUCKET)


def _bucket_edges(staged: DataFrame, w_in, last: bool) -> Column:
    """True on the last (or first) row of each (key, bucket) in window order.

    Taken from the same window as the per-row values, so the summary is a
    filter of the window's output and shares its shuffle, instead of a
    separate aggregate that would scan and shuffle the input again."""
    return (F.lead if last else F.lag)(F.lit(1)).over(w_in).isNull()


def neighbor(df: DataFrame, keys: Sequence[str], order: Sequence[OrderTerm], bucket: Column,
             values: Sequence[str], name: str, direction: str = "previous",
             late: Mapping[str, Callable[[], Column]] | None = None) -> DataFrame:
    """Add struct column ``name`` with ``values`` of the previous (or next) row
    of the same key in ``order``; NULL for the first (or last) row.

    ``bucket`` must be non-decreasing along ``order``.  With ties in the whole
    order, the rows tied must agree on ``values`` for the result to be
    deterministic.

    ``late`` names wide columns that follow from others of their row.  They are
    left out when the rows are shuffled and computed afterwards.
    """
    previous = direction == "previous"
    payload = F.struct(*[F.col(v) for v in values])
    staged = _stage(df, keys, bucket)
    if late:
        staged = staged.drop(*late).repartition(_KEY, _BUCKET).withColumns({c: make() for c, make in late.items()})
    w_in = Window.partitionBy(_KEY, _BUCKET).orderBy(*_sort_exprs(order))
    staged = staged.withColumns({
        "_seq_inner": (F.lag if previous else F.lead)(payload).over(w_in),
        "_seq_edge_row": _bucket_edges(staged, w_in, last=previous),
        "_seq_edge": payload,
    })
    summary = staged.where("_seq_edge_row").select(_KEY, _BUCKET, "_seq_edge")
    w_b = Window.partitionBy(_KEY).orderBy(_bucket_sort(order))
    summary = summary.select(_KEY, _BUCKET, (F.lag if previous else F.lead)("_seq_edge").over(w_b).alias("_seq_across"))

    joined = _join_back(staged, summary, ["_seq_across"])
    return joined.withColumn(name, F.coalesce("_seq_inner", "_seq_across")).drop(
        "_seq_inner", "_seq_across", "_seq_edge_row", "_seq_edge"
    )


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[OrderTerm], bucket: Column,
                value: Column, name: str, inclusive: bool = False) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same key that
    come before this row in ``order`` (and this row too when ``inclusive``).

    Rows tied in the whole order are taken in an arbitrary but fixed order.
    """
    staged = _stage(df, keys, bucket).withColumn("_seq_value", value.cast("bigint"))
    w_in = Window.partitionBy(_KEY, _BUCKET).orderBy(*_sort_exprs(order))
    upto = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumns({
        "_seq_upto": F.coalesce(F.sum("_seq_value").over(upto), F.lit(0)),
        "_seq_edge_row": _bucket_edges(staged, w_in, last=True),
    })
    summary = staged.where("_seq_edge_row").select(_KEY, _BUCKET, F.col("_seq_upto").alias("_seq_total"))
    w_b = Window.partitionBy(_KEY).orderBy(_bucket_sort(order)).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        _KEY, _BUCKET, F.coalesce(F.sum("_seq_total").over(w_b), F.lit(0)).alias("_seq_before")
    )
    joined = _join_back(staged, summary, ["_seq_before"])
    own = F.lit(0) if inclusive else F.coalesce(F.col("_seq_value"), F.lit(0))
    return joined.withColumn(name, (F.col("_seq_before") + F.col("_seq_upto") - own).cast("bigint")).drop(
        "_seq_upto", "_seq_before", "_seq_value", "_seq_edge_row"
    )


def running_extremes(df: DataFrame, keys: Sequence[str], order: Sequence[OrderTerm], bucket: Column,
                     value: Column, before: str, after: str) -> DataFrame:
    """Add ``before``, the largest ``value`` over the rows of the same key that
    come strictly before this row in ``order`` (NULL for the first row), and
    ``after``, the smallest over those strictly after it (NULL for the last).

    Both come from one window, so the rows are shuffled once for the two."""
    earlier, later = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    staged = _stage(df, keys, bucket).withColumn("_seq_value", value)
    w_in = Window.partitionBy(_KEY, _BUCKET).orderBy(*_sort_exprs(order))
    summary = staged.groupBy(_KEY, _BUCKET).agg(F.max("_seq_value").alias("_seq_top"), F.min("_seq_value").alias("_seq_low"))
    w_b = Window.partitionBy(_KEY).orderBy(_bucket_sort(order))
    summary = summary.select(
        _KEY, _BUCKET,
        F.max("_seq_top").over(w_b.rowsBetween(*earlier)).alias("_seq_before"),
        F.min("_seq_low").over(w_b.rowsBetween(*later)).alias("_seq_after"),
    )
    staged = staged.withColumns({
        "_seq_max": F.max("_seq_value").over(w_in.rowsBetween(*earlier)),
        "_seq_min": F.min("_seq_value").over(w_in.rowsBetween(*later)),
    })
    joined = _join_back(staged, summary, ["_seq_before", "_seq_after"])
    return joined.withColumns({before: F.greatest("_seq_before", "_seq_max"), after: F.least("_seq_after", "_seq_min")}).drop(
        "_seq_max", "_seq_min", "_seq_before", "_seq_after", "_seq_value"
    )


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[OrderTerm], bucket: Column,
                value: Column, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` over the rows of the same key that
    come strictly before this row in ``order``; NULL for the first row."""
    return running_extremes(df, keys, order, bucket, value, name, "_seq_later").drop("_seq_later")


def group_max_join(df: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the largest non-NULL ``value`` among rows of the same key.

    A grouped aggregate joined back instead of a window, so the aggregate
    combines map-side and adaptive execution can split a hot key on the
    join (or broadcast the summary when it turns out small).
    """
    summary = df.groupBy(*keys).agg(F.max(value).alias(name))
    return join_on_keys(df, summary, keys, [name])


def group_count_join(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the number of rows sharing the key, via aggregate and join."""
    summary = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return join_on_keys(df, summary, keys, [name])
