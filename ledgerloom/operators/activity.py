"""Account activity analytics over the change log: lifecycles, reuse of ids,
status transitions and durations, daily status counts, change intervals,
late and replayed deliveries, hash collisions, validation and time
profiles."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import (
    count_where,
    iso_weekday,
    operation_rank,
    seconds_between,
    utc_day,
    utc_ts,
)
from ledgerloom.operators.changes import (
    distinct_changes,
    event_time_history,
    orderable_changes,
    rejection_reason,
    with_hash,
    with_previous,
    with_running_count,
)
from ledgerloom.operators.sequence import running_extremes, running_sum
from ledgerloom.session import materialize

# The statuses the account source writes, spelled exactly.
KNOWN_STATUSES = ("opened", "blocked", "arrested", "reserved", "closed")

# Log positions are sparse 64-bit numbers; their top bits give ordered
# buckets that split one account's arrivals over many tasks.
LSN_BUCKET_SHIFT = 48

# Capture times as whole microseconds: what is added so that none is negative,
# and the number of bits that hold every time up to the year 9999.
FIRST_TIME = 1 << 56
TIME_BITS = 59


def _op_counts(op: Column) -> list[Column]:
    return [
        count_where(op == "I").alias("inserts"),
        count_where(op == "U").alias("updates"),
        count_where(op == "D").alias("deletes"),
    ]


def lifecycle_summary(log: DataFrame) -> DataFrame:
    """One row per account: first creation, first and last capture, change
    counts, and whether its last change in event order is a deletion."""
    changes = with_hash(distinct_changes(log))
    orderable = rejection_reason().isNull()
    order_key = F.when(
        orderable,
        F.struct("updated_dttm", operation_rank(F.col("operation_type")), "hash", "change_lsn"),
    )
    return changes.groupBy("id").agg(
        F.min("create_dttm").alias("first_create_dttm"),
        F.min("updated_dttm").alias("first_change_dttm"),
        F.max("updated_dttm").alias("last_change_dttm"),
        F.count(F.lit(1)).alias("changes"),
        *_op_counts(F.col("operation_type")),
        F.max_by(F.col("operation_type") == "D", order_key).alias("ends_deleted"),
    )


def id_reuse(log: DataFrame) -> DataFrame:
    """Accounts inserted again after a deletion, with the number of such inserts."""
    changes = with_running_count(orderable_changes(log), F.col("operation_type") == "D", "_deletes_before")
    return (
        changes.where((F.col("operation_type") == "I") & (F.col("_deletes_before") > 0))
        .groupBy("id").agg(F.count(F.lit(1)).alias("reuses"))
    )


def status_transitions(log: DataFrame) -> DataFrame:
    """Counts of (previous status, status) between consecutive changes."""
    changes = with_previous(orderable_changes(log), ["status_nm"])
    return (
        changes.where(F.col("prev").isNotNull())
        .groupBy(F.col("prev.status_nm").alias("from_status"), F.col("status_nm").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def status_durations(log: DataFrame, until: _dt.datetime) -> DataFrame:
    """Seconds each account spent in each status up to ``until``."""
    history = event_time_history(log).where(F.col("operation_type") != "D")
    seconds = seconds_between(F.least(F.col("valid_to_dttm"), utc_ts(until)), F.col("valid_from_dttm"))
    return (
        history.withColumn("_s", seconds).where(F.col("_s") > 0)
        .groupBy("id", "status_nm").agg(F.sum("_s").alias("seconds"))
    )


def daily_status_counts(log: DataFrame, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Live accounts per status at the end of each day in [first_day, last_day].

    A version is live at the end of day d when it starts before the next
    midnight and ends at or after it.  Instead of expanding every version
    into its days, each version adds +1 on its first live day and -1 after
    its last; a running sum per status over the (few) days with changes
    gives the count, which is then spread over the days until the next change.
    """
    lo, end = F.lit(first_day), F.date_add(F.lit(last_day), 1)
    live = event_time_history(log).where(F.col("operation_type") != "D")
    spans = live.select(
        "status_nm",
        F.greatest(utc_day(F.col("valid_from_dttm")), lo).alias("start"),
        F.least(utc_day(F.col("valid_to_dttm")), end).alias("stop"),
    ).where(F.col("start") < F.col("stop"))
    steps = spans.select("status_nm", F.col("start").alias("day"), F.lit(1).alias("step")).unionByName(
        spans.where(F.col("stop") < end).select("status_nm", F.col("stop").alias("day"), F.lit(-1).alias("step"))
    )
    per_day = steps.groupBy("status_nm", "day").agg(F.sum("step").alias("step"))
    w = Window.partitionBy("status_nm").orderBy("day")
    running = per_day.select(
        "status_nm",
        "day",
        F.sum("step").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("accounts"),
        F.coalesce(F.lead("day").over(w), end).alias("next_day"),
    ).where(F.col("accounts") > 0)
    return running.select(
        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day"),
        "status_nm",
        F.col("accounts").cast("bigint").alias("accounts"),
    )


def change_interval_quantiles(log: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the seconds between consecutive changes of an
    account, from a mergeable sketch (relative rank error 1/accuracy)."""
    history = event_time_history(log).where(F.col("has_next"))
    seconds = seconds_between(F.col("valid_to_dttm"), F.col("valid_from_dttm"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = history.agg(F.percentile_approx(seconds, qs, accuracy).alias("v"))
    return sketch.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("seconds"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.seconds").cast("double").alias("seconds")
    )


def _time_levels(time: str, bit: int, keep: str) -> Column:
    """For each level b at which a time has ``bit`` and ``keep`` holds: b and the
    time's block of 2**b microseconds, or the one after it for a 0 bit."""
    block = f"shiftright({time}, b)"
    return F.expr(
        f"transform(filter(sequence(0, {TIME_BITS - 1}), b -> {block} % 2 = {bit} AND {keep}), b -> struct(b AS level, {block} + {1 - bit} AS block))"
    )


def late_changes(log: DataFrame) -> DataFrame:
    """Changes that arrived after a later-captured change of their account.

    The latest time before and the earliest after each arrival find the late
    changes, the ones that overtook any, and the largest lead.  All other
    changes, which are most, are done.

    How many overtook a late change is counted without pairing the two.  Times
    are whole numbers.  A greater one has the same leading bits up to some
    level, and there a 1 where the smaller one has a 0.  So every overtaking
    change is listed under its block of time at each level with a 1, and a
    late change looks at one block for each level with a 0: it needs the
    number of changes listed there that arrived before it, a running count.
    No change has more than ``TIME_BITS`` entries, however late it is and
    however many changes its account has.
    """
    micros = F.unix_micros("updated_dttm") + F.lit(FIRST_TIME)
    changes = distinct_changes(log).where(F.col("updated_dttm").isNotNull()).select("id", "updated_dttm", "change_lsn", micros.alias("t"))
    lsn = F.col("change_lsn")
    ranked = running_extremes(
        changes, ["id"], [(lsn, False)], F.shiftright(lsn, LSN_BUCKET_SHIFT), F.col("t"), "latest_before", "earliest_after"
    )
    late, overtook = F.col("latest_before") > F.col("t"), F.col("earliest_after") < F.col("t")
    marked = materialize(ranked.where(late | overtook), "late-changes")

    # levels at which nothing can be found are left out
    looks = _time_levels("t", 0, "shiftright(t, b) < shiftright(latest_before, b)")
    listed = _time_levels("t", 1, "shiftright(earliest_after, b) < shiftright(t, b)")
    entries = marked.where(late).select("id", "change_lsn", F.lit(1).alias("looks"), F.inline(looks)).unionByName(
        marked.where(overtook).select("id", "change_lsn", F.lit(0).alias("looks"), F.inline(listed))
    )
    counted = running_sum(
        entries, ["id", "level", "block"], [(lsn, False), (F.col("looks"), False)], F.shiftright(lsn, LSN_BUCKET_SHIFT),
        1 - F.col("looks"), "earlier",
    )
    overtaken = counted.where("looks = 1").groupBy("change_lsn").agg(F.sum("earlier").cast("bigint").alias("overtaken_by"))
    return marked.where(late).join(overtaken, "change_lsn").select(
        "change_lsn", "id", "updated_dttm", "overtaken_by", ((F.col("latest_before") - F.col("t")) / F.lit(1_000_000.0)).alias("max_lead_seconds"),
    )


def replayed_changes(log: DataFrame) -> DataFrame:
    """Changes delivered more than once, with their delivery counts."""
    return (
        log.groupBy("change_lsn").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def hash_collisions(log: DataFrame) -> DataFrame:
    """Content hashes carried by two or more accounts.  Two grouped
    aggregates (per hash and account, then per hash), both combined map-side."""
    per_account = with_hash(distinct_changes(log)).groupBy("hash", "id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_account.groupBy("hash").agg(F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("changes"))
        .where(F.col("accounts") > 1)
    )


def change_rule_breaks(log: DataFrame) -> DataFrame:
    """One row per distinct change and basic rule it breaks."""
    op, status = F.col("operation_type"), F.col("status_nm")
    rules = F.array(
        F.when(~F.coalesce(op.isin("I", "U", "D"), F.lit(False)), F.lit("bad_operation")),
        F.when(F.col("updated_dttm").isNull(), F.lit("no_capture_time")),
        F.when(F.col("create_dttm").isNull(), F.lit("no_create_time")),
        F.when(status.isNotNull() & ~status.isin(*KNOWN_STATUSES), F.lit("unknown_status")),
    )
    return distinct_changes(log).select(
        "change_lsn", "id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")
    )


def hourly_operations(log: DataFrame) -> DataFrame:
    """Distinct changes per UTC hour of capture, all and per operation."""
    changes = distinct_changes(log).where(F.col("updated_dttm").isNotNull())
    return changes.groupBy(F.date_trunc("hour", "updated_dttm").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("changes"), *_op_counts(F.col("operation_type"))
    )


def weekday_profile(log: DataFrame) -> DataFrame:
    """Distinct changes and changed accounts per ISO weekday of capture.

    Counted per (weekday, account) first, so the distinct account count
    needs no second distinct aggregation."""
    changes = distinct_changes(log).where(F.col("updated_dttm").isNotNull())
    per_account = changes.groupBy(iso_weekday(utc_day(F.col("updated_dttm"))).alias("day_of_week"), "id").agg(
        F.count(F.lit(1)).alias("changes"), *_op_counts(F.col("operation_type"))
    )
    return per_account.groupBy("day_of_week").agg(
        F.sum("changes").alias("changes"),
        F.sum("inserts").alias("inserts"),
        F.sum("updates").alias("updates"),
        F.sum("deletes").alias("deletes"),
        F.count(F.lit(1)).alias("accounts"),
    )


def approx_accounts_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts changed per UTC capture day."""
    changes = log.where(F.col("updated_dttm").isNotNull())
    return changes.groupBy(utc_day(F.col("updated_dttm")).alias("change_day")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("accounts_estimate")
    )
