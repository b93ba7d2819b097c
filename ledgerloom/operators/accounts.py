"""Account model: conforming loads, dictionaries, point-in-time snapshots,
integrity checks and id assignment.

Dictionaries are fixed, small tables; joins to them are left to the
planner, which broadcasts them from their measured size.  Account, link and
counterparty tables grow with the bank and are joined by shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.columns import count_where, valid_on
from ledgerloom.operators.periods import join_periods, merge_periods, periods_of
from ledgerloom.operators.quality import any_null, check_constraints
from ledgerloom.operators.sequence import running_max, running_sum
from ledgerloom.schemas import BANK_ACCOUNT, COUNTERPARTY, COUNTERPARTY_X_ACCOUNT, MODEL_COUNTERPARTY_COLUMNS
from ledgerloom.session import materialize

MASTER_SOURCE = "MDMP"

# Keys of the account model tables, as the model declares them.
MODEL_KEYS = {
    "bank_account": ("account_num", "effective_from_date"),
    "counterparty": ("counterparty_rk", "effective_from_date"),
    "counterparty_x_account": ("counterparty_rk", "account_num", "effective_from_date"),
}
# Columns the model allows to be NULL; every other column is NOT NULL.
MODEL_NULLABLE = {"bank_account": ("account_close_date",)}

# Account number layout: 20 digits, the second-order ledger account in
# places 1 to 5 and the currency code in places 6 to 8.
ACCOUNT_NUM_PATTERN = r"^[0-9]{20}\z"
LEDGER_PLACES = (1, 5)
CURRENCY_PLACES = (6, 3)


def model_tables(accounts: DataFrame, parties: DataFrame, links: DataFrame) -> dict[str, DataFrame]:
    """The three account model tables conformed to their declared columns:
    master counterparties only, without the source column."""
    masters = parties.where(F.col("src_cd") == MASTER_SOURCE)
    return {
        "bank_account": conform(accounts, BANK_ACCOUNT),
        "counterparty": conform(masters, StructType([COUNTERPARTY[c] for c in MODEL_COUNTERPARTY_COLUMNS])),
        "counterparty_x_account": conform(links, COUNTERPARTY_X_ACCOUNT),
    }


def not_null_columns(name: str, df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in MODEL_NULLABLE.get(name, ())]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns with casts on assignment, by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def model_constraint_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and duplicate-key violations of every model table, one row per check."""
    out = None
    for name, df in tables.items():
        checks = check_constraints(df, name, not_null_columns(name, df), MODEL_KEYS[name])
        out = checks if out is None else out.unionByName(checks)
    return out


def null_violation_flag(name: str, df: DataFrame) -> Column:
    return any_null(not_null_columns(name, df))


def _valid_rows(df: DataFrame, day: _dt.date, live_only: bool = True) -> DataFrame:
    rows = df.where(valid_on(F.col("effective_from_date"), F.col("effective_to_date"), day))
    return rows.where(~F.col("deleted_flg")) if live_only else rows


def dictionary_lookup(currency: DataFrame, status: DataFrame, balance: DataFrame, branch: DataFrame,
                      types: DataFrame, day: _dt.date) -> DataFrame:
    """(dictionary, code, label) rows valid on ``day`` and not deleted; the
    counterparty type dictionary has no dates and its code is source/code."""
    parts = [
        _valid_rows(currency, day).select(F.lit("currency").alias("dictionary"),
                                          F.col("currency_cd").alias("code"), F.col("currency_abc_cd").alias("label")),
        _valid_rows(status, day).select(F.lit("status").alias("dictionary"),
                                        F.col("status_cd").cast("string").alias("code"), F.col("status_name").alias("label")),
        _valid_rows(balance, day).select(F.lit("balance_account").alias("dictionary"),
                                         F.col("second_order_account_num").alias("code"),
                                         F.col("balance_name").alias("label")),
        _valid_rows(branch, day).select(F.lit("bank_branch").alias("dictionary"),
                                        F.col("bank_cd").alias("code"), F.col("bank_name").alias("label")),
        types.select(F.lit("counterparty_type").alias("dictionary"),
                     F.concat(F.col("src_cd"), F.lit("/"), F.col("counterparty_type_cd").cast("string")).alias("code"),
                     F.col("counterparty_type_desc").alias("label")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def accounts_as_of(accounts: DataFrame, links: DataFrame, parties: DataFrame, currency: DataFrame,
                   status: DataFrame, balance: DataFrame, branch: DataFrame, day: _dt.date) -> DataFrame:
    """Live account versions on ``day`` with owner, owner name and dictionary
    labels valid that day; unmatched attributes stay NULL."""
    acc = _valid_rows(accounts, day)
    owners = _valid_rows(links, day, live_only=False).select("account_num", "counterparty_rk")
    names = (
        _valid_rows(parties.where(F.col("src_cd") == MASTER_SOURCE), day, live_only=False)
        .select("counterparty_rk", "counterparty_name")
    )
    cur = _valid_rows(currency, day).select("currency_cd", "currency_abc_cd")
    st = _valid_rows(status, day).select("status_cd", "status_name")
    bal = _valid_rows(balance, day).select("second_order_account_num", "balance_name")
    br = _valid_rows(branch, day).select("bank_cd", "bank_name")
    joined = (
        acc.join(cur, "currency_cd", "left")
        .join(st, "status_cd", "left")
        .join(bal, "second_order_account_num", "left")
        .join(br, "bank_cd", "left")
        .join(owners, "account_num", "left")
        .join(names, "counterparty_rk", "left")
    )
    return joined.select(
        "account_num", "account_type", "account_open_date", "counterparty_rk", "counterparty_name",
        "currency_abc_cd", "status_name", "balance_name", "bank_name",
    ).distinct()


def account_dimension_history(accounts: DataFrame, links: DataFrame, parties: DataFrame, currency: DataFrame,
                              status: DataFrame, balance: DataFrame, branch: DataFrame) -> DataFrame:
    """The rows of :func:`accounts_as_of` for every date: one row for each
    period [valid_from, valid_to) in which an account with the same
    attributes, owner and labels is among them.

    Each join cuts the account's periods where the joined attribute changes;
    in the end, periods that differ in nothing shown are merged again.  They are
    dealt out by account before, so that no task joins and merges at once."""
    live = ~F.col("deleted_flg")
    rows = periods_of(accounts.where(live), [
        "account_num", "account_type", "account_open_date", "currency_cd", "status_cd", "second_order_account_num", "bank_cd",
    ])
    for table, key, label in (
        (currency, "currency_cd", "currency_abc_cd"), (status, "status_cd", "status_name"),
        (balance, "second_order_account_num", "balance_name"), (branch, "bank_cd", "bank_name"),
    ):
        rows = join_periods(rows, periods_of(table.where(live), [key, label]), key).drop(key)
    masters = parties.where(F.col("src_cd") == MASTER_SOURCE)
    rows = join_periods(rows, periods_of(links, ["account_num", "counterparty_rk"]), "account_num")
    rows = join_periods(rows, periods_of(masters, ["counterparty_rk", "counterparty_name"]), "counterparty_rk")
    return merge_periods(rows.repartition("account_num")).select(
        "account_num", "account_type", "account_open_date", "counterparty_rk", "counterparty_name",
        "currency_abc_cd", "status_name", "balance_name", "bank_name", F.col("start").alias("valid_from"), F.col("end").alias("valid_to"),
    )


def account_number_check(accounts: DataFrame) -> DataFrame:
    """One row per distinct (number, ledger, currency) and broken layout rule."""
    triples = accounts.select("account_num", "second_order_account_num", "currency_cd").distinct()
    num = F.col("account_num")
    rules = F.array(
        F.when(~num.rlike(ACCOUNT_NUM_PATTERN), F.lit("bad_format")),
        F.when(F.substring(num, *LEDGER_PLACES) != F.col("second_order_account_num"), F.lit("ledger_mismatch")),
        F.when(F.substring(num, *CURRENCY_PLACES) != F.col("currency_cd"), F.lit("currency_mismatch")),
    )
    return triples.select(
        "account_num", "second_order_account_num", "currency_cd",
        F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("problem"),
    )


def dictionary_coverage(accounts: DataFrame, currency: DataFrame, status: DataFrame, balance: DataFrame,
                        branch: DataFrame) -> DataFrame:
    """Codes used by accounts that no dictionary row of any date defines."""
    specs = [
        ("currency", "currency_cd", currency, "currency_cd"),
        ("status", "status_cd", status, "status_cd"),
        ("ledger", "second_order_account_num", balance, "second_order_account_num"),
        ("branch", "bank_cd", branch, "bank_cd"),
    ]
    out = None
    for code_type, col, dictionary, dict_col in specs:
        used = accounts.groupBy(F.col(col).cast("string").alias("code")).agg(F.count(F.lit(1)).alias("account_rows"))
        known = dictionary.select(F.col(dict_col).cast("string").alias("code")).distinct()
        missing = used.join(known, "code", "left_anti").select(
            F.lit(code_type).alias("code_type"), "code", "account_rows"
        )
        out = missing if out is None else out.unionByName(missing)
    return out


def link_integrity(links: DataFrame, accounts: DataFrame, parties: DataFrame) -> DataFrame:
    """Link pairs naming an unknown account or an unknown master counterparty,
    with the number of link rows of the pair."""
    pairs = links.groupBy("account_num", "counterparty_rk").agg(F.count(F.lit(1)).alias("links"))
    known_accounts = accounts.select("account_num").distinct()
    known_parties = parties.where(F.col("src_cd") == MASTER_SOURCE).select("counterparty_rk").distinct()
    unknown_account = pairs.join(known_accounts, "account_num", "left_anti").withColumn(
        "problem", F.lit("unknown_account")
    )
    unknown_party = pairs.join(known_parties, "counterparty_rk", "left_anti").withColumn(
        "problem", F.lit("unknown_counterparty")
    )
    cols = ["account_num", "counterparty_rk", "problem", "links"]
    return unknown_account.select(*cols).unionByName(unknown_party.select(*cols))


def accounts_per_counterparty(links: DataFrame, accounts: DataFrame, day: _dt.date) -> DataFrame:
    """Per owner with a link valid on ``day``: distinct linked accounts and
    those with a live version that day.  Distinct pairs first, so an owner
    of very many accounts is combined map-side."""
    pairs = _valid_rows(links, day, live_only=False).select("counterparty_rk", "account_num").distinct()
    live = _valid_rows(accounts, day).select("account_num").distinct().withColumn("_live", F.lit(True))
    flagged = pairs.join(live, "account_num", "left")
    return flagged.groupBy("counterparty_rk").agg(
        F.count(F.lit(1)).alias("linked_accounts"),
        count_where(F.col("_live")).alias("live_accounts"),
    )


def branch_currency_counts(accounts: DataFrame, day: _dt.date) -> DataFrame:
    """Distinct live accounts on ``day`` per branch and currency."""
    return (
        _valid_rows(accounts, day).select("bank_cd", "currency_cd", "account_num").distinct()
        .groupBy("bank_cd", "currency_cd").agg(F.count(F.lit(1)).alias("accounts"))
    )


def monthly_account_movements(accounts: DataFrame, last_month: _dt.date) -> DataFrame:
    """Per month up to ``last_month``, branch and currency: live accounts at its
    start and end, and how many came and went in between.

    Only month starts count, so each run of months in which an account is
    live in a group gives two rows: one where it comes and one where it goes.
    If the account was live nowhere before (or after) it is opened (or closed),
    else moved.  Stocks are running sums of these movements."""
    group = ["bank_cd", "currency_cd"]
    following = lambda day: F.when(F.dayofmonth(day) == 1, F.col(day)).otherwise(F.add_months(F.trunc(day, "month"), 1))
    live = periods_of(accounts.where(~F.col("deleted_flg")), ["account_num", *group])
    months = live.withColumns({"start": following("start"), "end": following("end")}).where("start < end")
    anywhere = merge_periods(months.select("account_num", "start", "end")).select(
        F.col("account_num").alias("of"), F.col("start").alias("first"), F.col("end").alias("last")
    )
    runs = merge_periods(months).join(anywhere, (F.col("account_num") == F.col("of")) & (F.col("start") >= F.col("first")) & (F.col("end") <= F.col("last")))
    steps = runs.select(*group, F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.when(F.col("start") == F.col("first"), "opened").otherwise("moved_in").alias("step")),
        F.struct(F.col("end").alias("at"), F.when(F.col("end") == F.col("last"), "closed").otherwise("moved_out").alias("step")),
    )))
    kinds = ("opened", "moved_in", "closed", "moved_out")
    end = F.add_months(F.lit(last_month), 1)
    moved = steps.where(F.col("at") <= end).groupBy(*group, F.add_months("at", -1).alias("month_start")).agg(
        *[count_where(F.col("step") == k).alias(k) for k in kinds]
    )
    in_order = Window.partitionBy(*group).orderBy("month_start")
    net = F.col("opened") + F.col("moved_in") - F.col("closed") - F.col("moved_out")
    closing = F.sum(net).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    known = moved.withColumns({"closing_accounts": closing, "until": F.coalesce(F.lead("month_start").over(in_order), end)})
    # months without movements follow the last one that had some, while the stock lasts
    quiet = known.where("closing_accounts > 0 and add_months(month_start, 1) < until").select(
        *group, F.explode(F.sequence(F.add_months("month_start", 1), F.add_months("until", -1), F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
        *[F.lit(0).cast("bigint").alias(k) for k in kinds], "closing_accounts",
    )
    return known.drop("until").unionByName(quiet).select(
        "month_start", *group, (F.col("closing_accounts") - net).alias("opening_accounts"), "opened", "moved_in", "closed", "moved_out", "closing_accounts",
    )


def balance_account_summary(accounts: DataFrame, balance: DataFrame, day: _dt.date) -> DataFrame:
    """Distinct live accounts on ``day`` per ledger account, with its chart-of-accounts row."""
    counts = (
        _valid_rows(accounts, day).select("second_order_account_num", "account_num").distinct()
        .groupBy("second_order_account_num").agg(F.count(F.lit(1)).alias("accounts"))
    )
    chart = _valid_rows(balance, day, live_only=False).select(
        "second_order_account_num", "first_order_account_num", "balance_attribute", "balance_name"
    )
    return counts.join(chart, "second_order_account_num", "left").select(
        "second_order_account_num", "first_order_account_num", "balance_attribute", "balance_name", "accounts"
    )


def closed_in_period(accounts: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Accounts with a close date in [first, last], with the earliest such date."""
    return (
        accounts.where(F.col("account_close_date").between(F.lit(first), F.lit(last)))
        .groupBy("account_num").agg(F.min("account_close_date").alias("account_close_date"))
    )


def consecutive_ids(ordered: DataFrame, order: Sequence[str], start: Column | int, name: str = "id",
                    partitions: int | None = None) -> DataFrame:
    """Number the rows of ``ordered`` start+1, start+2, ... in ``order``
    (which must be a total order), without gathering them in one task.

    Rows are range-partitioned on the order and numbered within their
    range; the count of each range (one small row per range) gives the
    offset added to its numbers.  The range split is written out first,
    so a recomputed task sees the same ranges.
    """
    n = partitions or ordered.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = materialize(
        ordered.repartitionByRange(int(n), *order).withColumn("_range", F.spark_partition_id()), "id_ranges"
    )
    within = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = within.join(offsets, "_range")
    return numbered.withColumn(name, (base + F.col("_offset") + F.col("_pos")).cast("bigint")).drop(
        "_range", "_pos", "_offset"
    )


def new_account_ids(accounts: DataFrame, id_map: DataFrame | None, start: int) -> DataFrame:
    """Ids for account numbers not yet in ``id_map``: consecutive from
    ``start`` + 1, in order of first open date, then number."""
    numbers = accounts.groupBy("account_num").agg(F.min("account_open_date").alias("_first_open"))
    if id_map is not None:
        numbers = numbers.join(id_map.select("account_num"), "account_num", "left_anti")
    return consecutive_ids(numbers, ["_first_open", "account_num"], start).select("account_num", "id")


def owner_periods(links: DataFrame) -> DataFrame:
    """Per account and owner, the maximal periods of ownership: live
    (not deleted), non-empty link versions of the same owner that overlap
    or meet end to start are merged into one [owned_from, owned_to).

    Gaps and islands in two running passes per (account, owner): a version
    starts a new period when it begins after every earlier version ended;
    the running count of such starts numbers the periods.  Both passes use
    the bucketed ordered operators (bucketed by start year)."""
    keys = ["account_num", "counterparty_rk"]
    versions = (
        links.where(~F.col("deleted_flg") & (F.col("effective_from_date") < F.col("effective_to_date")))
        .select(*keys, F.col("effective_from_date").alias("_from"), F.col("effective_to_date").alias("_to"))
        .distinct()
    )
    order = [(F.col("_from"), False), (F.col("_to"), False)]
    ended = running_max(versions, keys, order, F.year("_from"), F.col("_to"), "_ended")
    starts = (F.col("_ended").isNull() | (F.col("_from") > F.col("_ended"))).cast("int")
    numbered = running_sum(ended, keys, order, F.year("_from"), starts, "_period", inclusive=True)
    return numbered.groupBy(*keys, "_period").agg(
        F.min("_from").alias("owned_from"), F.max("_to").alias("owned_to")
    ).drop("_period")
