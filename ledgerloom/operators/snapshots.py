"""Full snapshots of the account source: history, change capture, and
reconciliation against the change log.

Snapshots are numbered 1..K by their distinct ``snapshot_dttm``.  The list
of instants is one small row per snapshot taken, so it is joined by the
planner's choice (broadcast when small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import OPEN_TIMESTAMP
from ledgerloom.operators.changes import orderable_changes, with_hash

ROW_COLUMNS = ("id", "status_nm", "create_dttm", "update_dttm")


def snapshot_numbers(snapshots: DataFrame) -> DataFrame:
    """(snapshot_dttm, k) with k = 1..K in time order, plus ``next_dttm``,
    the following snapshot's instant (NULL for the last)."""
    instants = snapshots.select("snapshot_dttm").distinct()
    w = Window.orderBy("snapshot_dttm")
    return instants.select(
        "snapshot_dttm",
        F.row_number().over(w).alias("k"),
        F.lead("snapshot_dttm").over(w).alias("next_dttm"),
    )


def numbered_rows(snapshots: DataFrame) -> DataFrame:
    """Distinct (k, id, status_nm, create_dttm, update_dttm) rows."""
    rows = snapshots.select(*ROW_COLUMNS, "snapshot_dttm").distinct()
    return rows.join(snapshot_numbers(snapshots), "snapshot_dttm")


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Versions: maximal runs of consecutive snapshots showing the same row of an id.

    Gaps and islands: within one distinct row, k minus its rank is constant
    along a run of consecutive snapshots.  Each group is one row of one id
    across snapshots, so it holds at most K rows."""
    numbered = numbered_rows(snapshots)
    runs = numbered.withColumn(
        "_island", F.col("k") - F.row_number().over(Window.partitionBy(*ROW_COLUMNS).orderBy("k"))
    )
    spans = runs.groupBy(*ROW_COLUMNS, "_island").agg(F.min("k").alias("first_k"), F.max("k").alias("last_k"))
    nums = snapshot_numbers(snapshots)
    starts = nums.select(F.col("k").alias("first_k"), F.col("snapshot_dttm").alias("valid_from_dttm"))
    ends = nums.select(
        F.col("k").alias("last_k"),
        F.coalesce("next_dttm", F.lit(OPEN_TIMESTAMP).cast("timestamp_ntz")).alias("valid_to_dttm"),
    )
    return spans.join(starts, "first_k").join(ends, "last_k").select(
        *ROW_COLUMNS, "valid_from_dttm", "valid_to_dttm"
    )


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Changes between each snapshot and its predecessor: 'I' and 'U' with
    the later row, 'D' with each earlier row of an id that disappears.

    The earlier snapshot's rows are renumbered k + 1, so every comparison
    is an equi-join on (k, id); row values compare NULL-safely."""
    numbered = numbered_rows(snapshots)
    later = numbered.where(F.col("k") > 1).alias("l")
    earlier = numbered.withColumn("k", F.col("k") + 1).alias("e")
    same_row = (F.col("l.k") == F.col("e.k")) & (F.col("l.id") == F.col("e.id"))
    for c in ROW_COLUMNS[1:]:
        same_row = same_row & F.col(f"l.{c}").eqNullSafe(F.col(f"e.{c}"))
    new_rows = later.join(earlier, same_row, "left_anti")
    present = earlier.select("k", "id").distinct().withColumn("_was", F.lit(True))
    upserts = new_rows.join(present, ["k", "id"], "left").select(
        *ROW_COLUMNS,
        F.when(F.col("_was"), F.lit("U")).otherwise(F.lit("I")).alias("operation_type"),
        F.col("snapshot_dttm").alias("updated_dttm"),
    )
    times = snapshot_numbers(snapshots).select("k", F.col("snapshot_dttm").alias("updated_dttm"))
    gone = earlier.drop("snapshot_dttm").join(later.select("k", "id").distinct(), ["k", "id"], "left_anti")
    deletes = gone.join(times, "k").select(*ROW_COLUMNS, F.lit("D").alias("operation_type"), "updated_dttm")
    return upserts.unionByName(deletes)


def next_snapshot(changes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``changes`` with ``_k0``, the number of the first snapshot at or after their
    capture time (one beyond the last if there is none).

    An as-of join through a calendar: the days on which anything happened are
    put in order once, with the number of snapshots before each and the
    snapshots of the day itself.  Changes then join their own day."""
    day = F.to_date("updated_dttm")
    taken = snapshots.select(F.col("snapshot_dttm").cast("timestamp").alias("at")).distinct().groupBy(F.to_date("at").alias("day")).agg(
        F.sort_array(F.collect_list("at")).alias("of_day")
    )
    days = changes.select(day.alias("day")).distinct().join(taken, "day", "full")
    earlier = F.sum(F.coalesce(F.size("of_day"), F.lit(0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    calendar = days.select("day", F.coalesce(earlier, F.lit(0)).alias("before"), F.coalesce("of_day", F.array().cast("array<timestamp>")).alias("of_day"))
    own = F.size(F.filter("of_day", lambda at: at < F.col("updated_dttm")))
    return changes.withColumn("day", day).join(calendar, "day").withColumn("_k0", (F.col("before") + own + 1).cast("int")).drop("day", "before", "of_day")


def states_at_snapshots(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The source state rebuilt from the log at each snapshot instant:
    (k, id, status_nm, create_dttm, update_dttm) for live ids.

    Each change is assigned the first snapshot at or after its capture
    time; per (id, snapshot) the last change in event order wins, and that
    state holds until the id's next snapshot with a change.  So the log is
    aggregated once, with no range join against the snapshots."""
    size = snapshots.select("snapshot_dttm").distinct().count()
    changes = with_hash(next_snapshot(orderable_changes(log).drop("hash"), snapshots).where(F.col("_k0") <= size))
    order_key = F.struct("updated_dttm", "_op_rank", F.unhex("hash"), "change_lsn")  # bytes sort like their digits, in half the space
    state = F.struct("operation_type", "status_nm", "create_dttm", "update_dttm")
    per_bucket = changes.groupBy("id", "_k0").agg(F.max_by(state, order_key).alias("s"))
    w = Window.partitionBy("id").orderBy("_k0")
    spans = per_bucket.withColumn("_until", F.coalesce(F.lead("_k0").over(w), F.lit(size + 1)) - 1)
    expanded = spans.select("id", "s", F.explode(F.sequence("_k0", "_until")).alias("k"))
    return expanded.where(F.col("s.operation_type") != "D").select(
        "k", "id", "s.status_nm",
        F.col("s.create_dttm").cast("timestamp_ntz").alias("create_dttm"),
        F.col("s.update_dttm").cast("timestamp_ntz").alias("update_dttm"),
    )


def reconcile(snapshots: DataFrame, log: DataFrame) -> DataFrame:
    """Per snapshot, ids on which the snapshot and the rebuilt state disagree."""
    state = states_at_snapshots(log, snapshots).select(
        "k", "id", F.struct("status_nm", "create_dttm", "update_dttm").alias("l_row"), F.lit(True).alias("_in_log")
    )
    shown = numbered_rows(snapshots).groupBy("k", "id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(F.struct("status_nm", "create_dttm", "update_dttm")).alias("s_row"),
    )
    both = state.join(shown, ["k", "id"], "full")
    kind = (
        F.when(F.col("_rows").isNull(), F.lit("only_in_log"))
        .when(F.col("_in_log").isNull(), F.lit("only_in_snapshot"))
        .when((F.col("_rows") > 1) | ~F.col("l_row").eqNullSafe(F.col("s_row")), F.lit("differs"))
    )
    times = snapshot_numbers(snapshots).select("k", "snapshot_dttm")
    return both.withColumn("kind", kind).where(F.col("kind").isNotNull()).join(times, "k").select(
        "snapshot_dttm", "id", "kind"
    )
