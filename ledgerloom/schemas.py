"""Declared schemas of the input tables and of the tables the jobs write.

Inputs are read with these schemas rather than inferred ones, so a drifted
file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


VALIDITY = (("effective_from_date", DateType()), ("effective_to_date", DateType()))
AUDIT = (
    ("user_nm", StringType()),
    ("deleted_flg", BooleanType()),
    ("processed_dttm", TimestampNTZType()),
)

# Change log of the account source: one row per captured insert, update or delete.
ACCOUNT_CHANGES = _schema(
    ("id", LongType()),
    ("status_nm", StringType()),
    ("create_dttm", TimestampType()),
    ("update_dttm", TimestampType()),
    ("operation_type", StringType()),
    ("updated_dttm", TimestampType()),
    ("change_lsn", LongType()),
)

# Periodic full copies of the account source.
ACCOUNT_SNAPSHOT = _schema(
    ("id", LongType()),
    ("status_nm", StringType()),
    ("create_dttm", TimestampNTZType()),
    ("update_dttm", TimestampNTZType()),
    ("snapshot_dttm", TimestampNTZType()),
)

COUNTERPARTY = _schema(
    ("counterparty_rk", LongType()),
    ("counterparty_name", StringType()),
    ("counterparty_type_cd", IntegerType()),
    ("src_cd", StringType()),
    *VALIDITY,
    *AUDIT,
)

DICT_COUNTERPARTY_TYPE_CD = _schema(
    ("counterparty_type_cd", IntegerType()),
    ("counterparty_type_desc", StringType()),
    ("src_cd", StringType()),
)

COUNTERPARTY_CONTACT = _schema(
    ("counterparty_rk", LongType()),
    *VALIDITY,
    ("contact_type_cd", StringType()),
    ("contact_desc", StringType()),
    ("trust_system_flg", BooleanType()),
    ("contact_quality_code", StringType()),
    ("src_cd", StringType()),
)

COUNTERPARTY_X_UNIQ_COUNTERPARTY = _schema(
    ("counterparty_rk", LongType()),
    ("uniq_counterparty_rk", LongType()),
    *VALIDITY,
)

BANK_ACCOUNT = _schema(
    ("account_num", StringType()),
    ("account_type", StringType()),
    ("account_open_date", DateType()),
    ("account_close_date", DateType()),
    ("currency_cd", StringType()),
    ("second_order_account_num", StringType()),
    ("status_cd", IntegerType()),
    ("bank_cd", StringType()),
    *VALIDITY,
    *AUDIT,
)

COUNTERPARTY_X_ACCOUNT = _schema(
    ("counterparty_rk", LongType()),
    ("account_num", StringType()),
    *VALIDITY,
    *AUDIT,
)

DICT_CURRENCY = _schema(
    ("currency_cd", StringType()),
    ("currency_abc_cd", StringType()),
    ("currency_name", StringType()),
    ("currency_country", StringType()),
    *VALIDITY,
    *AUDIT,
)

DICT_STATUS = _schema(("status_cd", IntegerType()), ("status_name", StringType()), *VALIDITY, *AUDIT)

DICT_BALANCE_ACCOUNT = _schema(
    ("first_order_account_num", StringType()),
    ("second_order_account_num", StringType()),
    ("balance_attribute", StringType()),
    ("balance_name", StringType()),
    *VALIDITY,
    *AUDIT,
)

DICT_BANK_BRANCH = _schema(
    ("bank_cd", StringType()),
    ("bank_name", StringType()),
    ("bank_address", StringType()),
    ("bank_phone", StringType()),
    *VALIDITY,
    *AUDIT,
)

INPUTS: dict[str, StructType] = {
    "account_changes": ACCOUNT_CHANGES,
    "account_snapshot": ACCOUNT_SNAPSHOT,
    "counterparty": COUNTERPARTY,
    "dict_counterparty_type_cd": DICT_COUNTERPARTY_TYPE_CD,
    "counterparty_contact": COUNTERPARTY_CONTACT,
    "counterparty_x_uniq_counterparty": COUNTERPARTY_X_UNIQ_COUNTERPARTY,
    "bank_account": BANK_ACCOUNT,
    "counterparty_x_account": COUNTERPARTY_X_ACCOUNT,
    "dict_currency": DICT_CURRENCY,
    "dict_status": DICT_STATUS,
    "dict_balance_account": DICT_BALANCE_ACCOUNT,
    "dict_bank_branch": DICT_BANK_BRANCH,
}

# Columns the account model declares NOT NULL: all of them but the close date.
NULLABLE_BY_DESIGN = {"bank_account": ("account_close_date",)}

# Master counterparty as the account model declares it: no source column.
MODEL_COUNTERPARTY_COLUMNS = (
    "counterparty_rk",
    "counterparty_name",
    "counterparty_type_cd",
    "effective_from_date",
    "effective_to_date",
    "user_nm",
    "deleted_flg",
    "processed_dttm",
)
