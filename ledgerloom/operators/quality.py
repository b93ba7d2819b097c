"""Constraint checks: NULLs in declared NOT NULL columns and repeated keys.

Parquet tables enforce neither, so writers check before they commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import count_where


def any_null(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def check_constraints(df: DataFrame, table_name: str, not_null: Sequence[str],
                      key: Sequence[str]) -> DataFrame:
    """One row per check with its violations, 0 included:
    ``not_null:COLUMN`` counts NULLs; ``duplicate_key`` counts rows beyond
    the first in groups sharing ``key`` (NULLs equal)."""
    nulls = df.agg(*[count_where(F.col(c).isNull()).alias(c) for c in not_null])
    stacked = nulls.select(
        F.explode(
            F.array(*[F.struct(F.lit(f"not_null:{c}").alias("check_name"), F.col(c).alias("violations"))
                      for c in not_null])
        ).alias("c")
    ).select("c.check_name", "c.violations")
    dups = (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("duplicate_key").alias("check_name"), "violations")
    )
    return stacked.unionByName(dups).select(F.lit(table_name).alias("table_name"), "check_name", "violations")


def require_clean_key(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Fail when ``key`` has a NULL or repeats in ``df``."""
    bad = (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | any_null(key))
    )
    if not bad.isEmpty():
        raise ValueError(f"{table_name}: key {list(key)} has NULLs or repeats")
