"""Account model jobs, each taking (spark, root) where ``root`` is the folder
holding the input tables.

Loads read with the declared schemas and write each table to a store under
the session's shared folder; a table that breaks a NOT NULL rule is
refused whole and leaves the previous version in place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerloom.functions.columns import count_where
from ledgerloom.operators import accounts as model
from ledgerloom.schemas import INPUTS
from ledgerloom.session import new_workspace, prepare
from ledgerloom.sources.store import TableStore, literal_rows
from ledgerloom.sources.tables import read_table

# The day the account snapshot and its reports look at.
SNAPSHOT_DAY = _dt.date(2023, 7, 1)
# The day the published dictionary lookup is valid on.
LOOKUP_DAY = _dt.date(2024, 4, 1)
# The period whose closed accounts are listed.
CLOSE_PERIOD = (_dt.date(2023, 1, 1), _dt.date(2023, 12, 31))
# The last month of the movement report.
LAST_REPORT_MONTH = _dt.date(2024, 3, 1)
DICTIONARIES = ("dict_currency", "dict_status", "dict_balance_account", "dict_bank_branch", "dict_counterparty_type_cd")

LOAD_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows_in", LongType(), False),
    StructField("null_violations", LongType(), False),
    StructField("rows_written", LongType(), False),
])


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, root, n) for n in names]


def _model(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    accounts, parties, links = _read(spark, root, "bank_account", "counterparty", "counterparty_x_account")
    return model.model_tables(accounts, parties, links)


def load_account_model(store: TableStore, tables: dict[str, DataFrame]) -> list[tuple[str, int, int, int]]:
    """Write each model table, counting NULL violations while writing, and
    commit it only when there are none.  Violating rows are written to a
    ``<table>_violations`` table.  Returns (table, rows in, violations, rows written)."""
    report = []
    for name, df in tables.items():
        bad = model.null_violation_flag(name, df)
        committed = store.replace(
            name, df, observe=[count_where(bad).alias("violations")],
            accept=lambda m: m["violations"] == 0,
        )
        rows_in, violations = store.last_metrics["rows"], store.last_metrics["violations"]
        if violations:
            store.replace(f"{name}_violations", df.where(bad))
        report.append((name, rows_in, violations, rows_in if committed is not None else 0))
    return report


def account_model_load(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_workspace(spark, "account_model"))
    report = load_account_model(store, _model(spark, root))
    return literal_rows(spark, report, LOAD_REPORT_SCHEMA)


def dictionary_load(spark: SparkSession, root: str) -> DataFrame:
    """Write each dictionary as its own table, then the lookup valid on the day."""
    frames = _read(spark, root, *DICTIONARIES)
    store = TableStore(spark, new_workspace(spark, "dictionaries"))
    written = [store.replace(name, df.select(*INPUTS[name].names)) for name, df in zip(DICTIONARIES, frames)]
    return store.replace("lookup", model.dictionary_lookup(*written, LOOKUP_DAY))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return model.model_constraint_checks(_model(spark, root))


def accounts_as_of(spark: SparkSession, root: str) -> DataFrame:
    frames = _read(spark, root, "bank_account", "counterparty_x_account", "counterparty", "dict_currency",
                   "dict_status", "dict_balance_account", "dict_bank_branch")
    return model.accounts_as_of(*frames, SNAPSHOT_DAY)


def account_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """The account dimension over all time, written as a table that replaces the old one."""
    frames = _read(spark, root, "bank_account", "counterparty_x_account", "counterparty", "dict_currency",
                   "dict_status", "dict_balance_account", "dict_bank_branch")
    store = TableStore(spark, new_workspace(spark, "account_dimension"))
    return store.replace("account_dimension", model.account_dimension_history(*frames))


def account_number_check(spark: SparkSession, root: str) -> DataFrame:
    return model.account_number_check(*_read(spark, root, "bank_account"))


def dictionary_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    frames = _read(spark, root, "bank_account", "dict_currency", "dict_status", "dict_balance_account",
                   "dict_bank_branch")
    return model.dictionary_coverage(*frames)


def link_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return model.link_integrity(*_read(spark, root, "counterparty_x_account", "bank_account", "counterparty"))


def accounts_per_counterparty(spark: SparkSession, root: str) -> DataFrame:
    links, accounts = _read(spark, root, "counterparty_x_account", "bank_account")
    return model.accounts_per_counterparty(links, accounts, SNAPSHOT_DAY)


def branch_currency_account_counts(spark: SparkSession, root: str) -> DataFrame:
    return model.branch_currency_counts(*_read(spark, root, "bank_account"), SNAPSHOT_DAY)


def monthly_account_movements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly movements of live accounts per branch and currency; the report table is replaced."""
    found = model.monthly_account_movements(*_read(spark, root, "bank_account"), LAST_REPORT_MONTH)
    return TableStore(spark, new_workspace(spark, "account_movements")).replace("account_movements", found)


def balance_account_summary(spark: SparkSession, root: str) -> DataFrame:
    accounts, balance = _read(spark, root, "bank_account", "dict_balance_account")
    return model.balance_account_summary(accounts, balance, SNAPSHOT_DAY)


def closed_accounts_in_period(spark: SparkSession, root: str) -> DataFrame:
    return model.closed_in_period(*_read(spark, root, "bank_account"), *CLOSE_PERIOD)


def assign_ids(store: TableStore, accounts: DataFrame, log: DataFrame) -> DataFrame:
    """Append ids for numbers not yet in the store's id map and return the map.

    New ids continue after the largest id in the log or the map, so a rerun
    over the same accounts appends nothing and assigns no number twice."""
    id_map = store.read("account_ids") if store.exists("account_ids") else None
    top = log.agg(F.max("id")).first()[0] or 0
    if id_map is not None:
        top = max(top, id_map.agg(F.max("id")).first()[0] or 0)
    store.append("account_ids", model.new_account_ids(accounts, id_map, top))
    return store.read("account_ids")


def assign_account_ids(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The id of each account number.  ``state`` is the folder that keeps the id
    map; called again with the same one, the job numbers only new accounts."""
    accounts, log = _read(spark, root, "bank_account", "account_changes")
    return assign_ids(TableStore(spark, state or new_workspace(spark, "account_ids")), accounts, log)


def account_owner_history(spark: SparkSession, root: str) -> DataFrame:
    """Who owned each account when: merged ownership periods per account and owner."""
    return model.owner_periods(*_read(spark, root, "counterparty_x_account"))
