"""Phone mart steps: natural persons, contact features, resolution to master
customers, duplicate and priority flags, collapsing and rebuilt validity.

Every per-number maximum or count is a grouped aggregate joined back
null-safely rather than a window, so a placeholder number carried by
thousands of customers is combined map-side, and adaptive execution can
split it on the join.  The steps within one customer (top weight, collapsing
and end dates) are windows: a customer has few contacts, and all three share
one shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import OPEN_DATE, current_at, flag
from ledgerloom.operators.sequence import group_count_join, group_max_join

# A step that makes a DataFrame's rows durable and cuts its lineage.
Materialize = Callable[[DataFrame], DataFrame]

# The master system, and the five systems whose contacts the mart reads.
MASTER_SOURCE = "MDMP"
KNOWN_SOURCES = ("MDMP", "WAYN", "RTLL", "RTLS", "CFTB")
# The master system's description of a natural person, exactly as written.
NATURAL_PERSON = "физическое лицо"
# Contact types that get an indicator column, with the indicator's name.
TYPE_FLAGS = (
    ("NotificPhone", "notification_flg"),
    ("ATMPhone", "atm_flg"),
    ("MobilePersonalPhone", "mobile_personal_flg"),
    ("MobileWorkNumber", "mobile_work_flg"),
    ("HomePhone", "home_flg"),
)
SOURCE_FLAGS = (
    ("MDMP", "mdmp_flg"),
    ("WAYN", "wayn_flg"),
    ("RTLL", "rtll_flg"),
    ("RTLS", "rtls_flg"),
    ("CFTB", "cftb_flg"),
)
# Priority weight terms: each outweighs all the terms after it together.
ACTIVE_POINTS = 100000
TRUST_POINTS = 10000
GOOD_POINTS = 1000
SOURCE_POINTS = (("MDMP", 500), ("WAYN", 400), ("RTLL", 300), ("RTLS", 200), ("CFTB", 100))
TYPE_POINTS = (
    ("NotificPhone", 50),
    ("ATMPhone", 40),
    ("MobilePersonalPhone", 30),
    ("MobileWorkNumber", 20),
    ("HomePhone", 10),
)
# Pattern a quality code must contain to count as good, in any case.
GOOD_QUALITY_PATTERN = "good"
# Attributes whose change makes a new mart version.
TRACKED = (
    "notification_flg", "atm_flg", "trust_system_flg", "duplication_flg",
    "main_dup_flg", "main_phone_flg", "contact_quality_code",
)

PERSON_COLUMNS = ("counterparty_rk", "effective_from_date", "effective_to_date", "counterparty_type_cd", "src_cd")
FEATURE_COLUMNS = (
    "counterparty_rk", "effective_from_date", "effective_to_date", "phone_type_cd", "phone_num",
    "trust_system_flg", "good_flg", *[f for _, f in TYPE_FLAGS], *[f for _, f in SOURCE_FLAGS],
    "date_weight_flg", "contact_quality_code", "src_cd",
)
# The features that the indicator columns follow from, and the recency flag.
PLAIN_COLUMNS = (
    "counterparty_rk", "effective_from_date", "effective_to_date", "phone_type_cd", "phone_num",
    "trust_system_flg", "date_weight_flg", "contact_quality_code", "src_cd",
)
CONTACT_COLUMNS = (
    "counterparty_rk", "effective_from_date", "effective_to_date", "contact_type_cd", "contact_desc",
    "trust_system_flg", "contact_quality_code", "src_cd",
)
SCORE_COLUMNS = (
    "counterparty_rk", "phone_num", "effective_from_date", "effective_to_date", "src_cd",
    "phone_type_cd", "duplication_flg", "weight",
)
COLLAPSE_COLUMNS = (
    "counterparty_rk", "phone_type_cd", "effective_from_date", "effective_to_date", "phone_num",
    "src_cd", "notification_flg", "atm_flg", "trust_system_flg", "duplication_flg", "main_dup_flg",
    "main_phone_flg", "contact_quality_code", "keep",
)
MART_FLAGS = ("notification_flg", "atm_flg", "trust_system_flg", "duplication_flg", "main_dup_flg", "main_phone_flg")
MART_COLUMNS = (
    "mdm_customer_rk", "phone_type_cd", "business_start_dt", "business_end_dt", "phone_num", *MART_FLAGS,
)


def individual_versions(parties: DataFrame, types: DataFrame) -> DataFrame:
    """Every version of master parties whose master type is a natural person, with all columns.

    A semi join keeps each party row once even if the code were listed
    twice; the planner broadcasts the dictionary when its size allows.
    """
    person_types = types.where(
        (F.col("src_cd") == MASTER_SOURCE) & (F.col("counterparty_type_desc") == NATURAL_PERSON)
    ).select("counterparty_type_cd")
    masters = parties.where(F.col("src_cd") == MASTER_SOURCE)
    return masters.join(person_types, "counterparty_type_cd", "left_semi")


def select_individuals(parties: DataFrame, types: DataFrame) -> DataFrame:
    """Type, source and validity of every version of natural persons in the master system."""
    return individual_versions(parties, types).select(*PERSON_COLUMNS)


def with_indicators(contacts: DataFrame) -> DataFrame:
    """The feature columns of contacts that have ``PLAIN_COLUMNS``: the
    indicators follow from type, source and quality."""
    typ, src = F.col("phone_type_cd"), F.col("src_cd")
    return contacts.withColumns({
        "good_flg": flag(F.col("contact_quality_code").rlike(f"(?i){GOOD_QUALITY_PATTERN}")),
        **{name: flag(typ == code) for code, name in TYPE_FLAGS},
        **{name: flag(src == code) for code, name in SOURCE_FLAGS},
    }).select(*FEATURE_COLUMNS)


def contact_features(contacts: DataFrame) -> DataFrame:
    """Contacts of the five known systems with their indicator columns and
    the recency flag (latest start date among rows with the same number)."""
    kept = contacts.where(F.col("src_cd").isin(*KNOWN_SOURCES)).select(
        "counterparty_rk",
        "effective_from_date",
        "effective_to_date",
        F.col("contact_type_cd").alias("phone_type_cd"),
        F.col("contact_desc").alias("phone_num"),
        F.col("trust_system_flg").cast("int").alias("trust_system_flg"),
        "contact_quality_code",
        "src_cd",
    )
    latest = group_max_join(kept, ["phone_num"], F.col("effective_from_date"), "_latest_from")
    return with_indicators(latest.withColumn("date_weight_flg", flag(F.col("effective_from_date") == F.col("_latest_from"))))


def current_person_keys(persons: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Distinct keys of persons with a version current at ``as_of``."""
    return (
        persons.where(current_at(F.col("effective_from_date"), F.col("effective_to_date"), as_of))
        .select("counterparty_rk").distinct()
    )


def current_bridge(bridge: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Bridge rows current at ``as_of``."""
    return bridge.where(current_at(F.col("effective_from_date"), F.col("effective_to_date"), as_of))


def bridged_masters(bridge: DataFrame, person_keys: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Distinct (local key, master key) pairs through current bridge rows to
    current persons."""
    masters = person_keys.select(F.col("counterparty_rk").alias("uniq_counterparty_rk"))
    return (
        current_bridge(bridge, as_of)
        .join(masters, "uniq_counterparty_rk", "left_semi")
        .select("counterparty_rk", "uniq_counterparty_rk").distinct()
    )


def contact_owners(persons: DataFrame, bridge: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Which current master person (``owner_rk``) the contacts of a party belong
    to: of master parties (``from_master``) itself, of local ones every
    current person that a current bridge row leads to."""
    keys = current_person_keys(persons, as_of)
    own = keys.select(F.lit(True).alias("from_master"), "counterparty_rk", F.col("counterparty_rk").alias("owner_rk"))
    bridged = bridged_masters(bridge, keys, as_of)
    return own.union(bridged.select(F.lit(False), "counterparty_rk", "uniq_counterparty_rk"))


def owned_contacts(contacts: DataFrame, owners: DataFrame) -> DataFrame:
    """``contacts`` once for each person they belong to (``owner_rk``)."""
    return contacts.withColumn("from_master", F.col("src_cd") == MASTER_SOURCE).join(owners, ["from_master", "counterparty_rk"]).drop("from_master")


def attach_owners(features: DataFrame, owners: DataFrame) -> DataFrame:
    """Contact features under the key of their owner, rows equal in all columns once.

    Indicators are left out while rows are shuffled and compared, and added afterwards."""
    owned = owned_contacts(features.select(*PLAIN_COLUMNS), owners).withColumn("counterparty_rk", F.col("owner_rk"))
    return with_indicators(owned.select(*PLAIN_COLUMNS).distinct())


def resolve_contacts(features: DataFrame, persons: DataFrame, bridge: DataFrame,
                     as_of: _dt.datetime) -> DataFrame:
    """Contacts attached to current master persons, without duplicates.

    Master-system contacts keep their key when it is a current person's;
    the others take the master key of every current bridge row that leads
    to a current person.  Rows equal in all columns are kept once.
    """
    return attach_owners(features, contact_owners(persons, bridge, as_of))


def duplicate_phone_flag(resolved: DataFrame) -> DataFrame:
    """1 when a non-NULL number shares its (number, end date) with another row."""
    counted = group_count_join(resolved, ["phone_num", "effective_to_date"], "_rows")
    return counted.withColumn(
        "duplication_flg", flag(F.col("phone_num").isNotNull() & (F.col("_rows") > 1))
    ).drop("_rows")


def _points(col: Column, table) -> Column:
    expr = None
    for code, pts in table:
        expr = F.when(col == code, pts) if expr is None else expr.when(col == code, pts)
    return expr.otherwise(0)


def priority_weight(as_of: _dt.datetime) -> Column:
    """The lexicographic weight; NULL trust or end date makes it NULL."""
    active = F.when(
        F.col("effective_to_date").cast("timestamp_ntz") >= F.lit(as_of).cast("timestamp_ntz"), ACTIVE_POINTS
    ).when(F.col("effective_to_date").isNotNull(), 0)
    return (
        active
        + F.col("trust_system_flg") * TRUST_POINTS
        + F.col("good_flg") * GOOD_POINTS
        + _points(F.col("src_cd"), SOURCE_POINTS)
        + _points(F.col("phone_type_cd"), TYPE_POINTS)
        + F.col("date_weight_flg")
    ).cast("int")


def with_weight(flagged: DataFrame, as_of: _dt.datetime) -> DataFrame:
    return flagged.withColumn("weight", priority_weight(as_of))


def main_flags(weighted: DataFrame) -> DataFrame:
    """Top weight per number among duplicates, and per customer; ties all win.

    The per-number maximum runs before the per-customer one."""
    by_number = group_max_join(weighted, ["phone_num"], F.col("weight"), "_number_top")
    main_dup = (
        F.when(F.col("duplication_flg") == 0, 1)
        .when(F.col("weight").isNull(), F.lit(None))
        .when(F.col("weight") == F.col("_number_top"), 1)
        .otherwise(0)
    )
    customer_top = F.max("weight").over(Window.partitionBy("counterparty_rk"))
    return by_number.withColumns({
        "main_dup_flg": main_dup.cast("int"), "main_phone_flg": flag(F.col("weight") == customer_top),
    }).drop("_number_top")


def collapse_order() -> list[Column]:
    """Order within (customer, number): start, type, source, end, tracked."""
    cols = ["effective_from_date", "phone_type_cd", "src_cd", "effective_to_date", *TRACKED]
    return [F.col(c).asc_nulls_last() for c in cols]


def mark_unchanged(flagged: DataFrame) -> DataFrame:
    """``keep`` = 0 when a row repeats its predecessor of the same customer
    and number in all tracked attributes (NULL equal to NULL), else 1."""
    order = Window.partitionBy("counterparty_rk", "phone_num").orderBy(*collapse_order())
    with_prev = flagged.withColumn("_prev", F.lag(F.struct(*TRACKED)).over(order))
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    return with_prev.withColumn("keep", F.when(F.col("_prev").isNotNull() & same, 0).otherwise(1)).drop("_prev")


def mart_order() -> list[Column]:
    """Order of kept rows within a customer: start, number, type, source, end, tracked."""
    cols = ["effective_from_date", "phone_num", "phone_type_cd", "src_cd", "effective_to_date", *TRACKED]
    return [F.col(c).asc_nulls_last() for c in cols]


def rebuild_validity(kept: DataFrame, by_number: bool = False) -> DataFrame:
    """Mart rows: each kept row ends at the next kept row's start, per
    customer (or per customer and number), or at the open-ended date."""
    keys = ["counterparty_rk", "phone_num"] if by_number else ["counterparty_rk"]
    following = F.lead("effective_from_date").over(Window.partitionBy(*keys).orderBy(*mart_order()))
    return kept.select(
        F.col("counterparty_rk").alias("mdm_customer_rk"),
        "phone_type_cd",
        F.col("effective_from_date").alias("business_start_dt"),
        F.coalesce(following, F.lit(OPEN_DATE)).alias("business_end_dt"),
        "phone_num",
        *[F.col(c).cast("boolean").alias(c) for c in MART_FLAGS],
    )


def scored_contacts(parties: DataFrame, types: DataFrame, contacts: DataFrame, bridge: DataFrame,
                    as_of: _dt.datetime, materialize: Materialize | None = None) -> DataFrame:
    """Resolved contacts with duplicate flag and weight (all feature columns kept).

    The flags that follow read the resolved contacts once for each number and
    once for each row; ``materialize`` is applied to them, so that the
    contacts themselves are read for the first step only."""
    cut = materialize or (lambda df: df)
    resolved = resolve_contacts(contact_features(contacts), select_individuals(parties, types), bridge, as_of)
    return with_weight(duplicate_phone_flag(cut(resolved)), as_of)


def collapsed_contacts(parties: DataFrame, types: DataFrame, contacts: DataFrame, bridge: DataFrame,
                       as_of: _dt.datetime, materialize: Materialize | None = None) -> DataFrame:
    """Scored contacts with the two main flags and ``keep``."""
    return mark_unchanged(main_flags(scored_contacts(parties, types, contacts, bridge, as_of, materialize)))


def phone_mart(parties: DataFrame, types: DataFrame, contacts: DataFrame, bridge: DataFrame,
               as_of: _dt.datetime, by_number: bool = False, materialize: Materialize | None = None) -> DataFrame:
    """The versioned phone mart, end to end."""
    collapsed = collapsed_contacts(parties, types, contacts, bridge, as_of, materialize)
    return rebuild_validity(collapsed.where(F.col("keep") == 1), by_number)
