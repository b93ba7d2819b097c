"""Phone mart jobs, each taking (spark, root) where ``root`` is the folder
holding the input tables.

The mart is built at 2024-04-01 12:00:00: persons and bridge rows current
at that instant count, and contacts ending after it are active.  The mart
job writes the persons table, replaces the mart in one commit and runs the
quality checks on the committed mart.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import contact_checks as checks
from ledgerloom.operators import contacts as steps
from ledgerloom.operators import matching, profiles
from ledgerloom.operators.components import clusters
from ledgerloom.session import materialize, new_workspace, prepare
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_table

# The instant the mart is built at, and the day its reports look at.
MART_AS_OF = _dt.datetime(2024, 4, 1, 12, 0, 0)
REPORT_DAY = _dt.date(2024, 4, 1)
# The earlier build that the mart is compared with.
EARLIER_AS_OF = _dt.datetime(2023, 10, 1, 12, 0, 0)
# Numbers carried by more customers than this are not used to link customers.
CLUSTER_MAX_CUSTOMERS = 100


def _cut(df: DataFrame) -> DataFrame:
    """Write rows that later steps read more than once under the session's
    shared folder, so the steps before them run once."""
    return materialize(df, "phone_mart")


class _Inputs:
    def __init__(self, spark: SparkSession, root: str):
        prepare(spark)
        self.parties = read_table(spark, root, "counterparty")
        self.types = read_table(spark, root, "dict_counterparty_type_cd")
        self.contacts = read_table(spark, root, "counterparty_contact")
        self.bridge = read_table(spark, root, "counterparty_x_uniq_counterparty")

    @property
    def persons(self) -> DataFrame:
        return steps.select_individuals(self.parties, self.types)

    def resolved(self) -> DataFrame:
        return steps.resolve_contacts(steps.contact_features(self.contacts), self.persons, self.bridge, MART_AS_OF)

    def scored(self) -> DataFrame:
        return steps.scored_contacts(self.parties, self.types, self.contacts, self.bridge, MART_AS_OF)

    def mart(self, by_number: bool = False, as_of: _dt.datetime = MART_AS_OF) -> DataFrame:
        return steps.phone_mart(self.parties, self.types, self.contacts, self.bridge, as_of, by_number,
                                materialize=_cut)


def select_individuals(spark: SparkSession, root: str) -> DataFrame:
    return _Inputs(spark, root).persons


def contact_features(spark: SparkSession, root: str) -> DataFrame:
    return steps.contact_features(_Inputs(spark, root).contacts)


def resolved_contacts(spark: SparkSession, root: str) -> DataFrame:
    return _Inputs(spark, root).resolved()


def duplicate_phone_flag(spark: SparkSession, root: str) -> DataFrame:
    return steps.duplicate_phone_flag(_Inputs(spark, root).resolved())


def contact_priority_score(spark: SparkSession, root: str) -> DataFrame:
    return _Inputs(spark, root).scored().select(*steps.SCORE_COLUMNS)


def main_phone_flags(spark: SparkSession, root: str) -> DataFrame:
    flagged = steps.main_flags(_Inputs(spark, root).scored())
    return flagged.select(*steps.SCORE_COLUMNS, "main_dup_flg", "main_phone_flg")


def collapse_unchanged_versions(spark: SparkSession, root: str) -> DataFrame:
    inputs = _Inputs(spark, root)
    collapsed = steps.collapsed_contacts(inputs.parties, inputs.types, inputs.contacts, inputs.bridge, MART_AS_OF,
                                         materialize=_cut)
    return collapsed.select(*steps.COLLAPSE_COLUMNS)


def build_phone_mart(spark: SparkSession, root: str, by_number: bool = False) -> TableStore:
    """Write persons, replace the mart in one commit, then check the
    committed mart and write the results beside it."""
    inputs = _Inputs(spark, root)
    store = TableStore(spark, new_workspace(spark, "phone_mart"))
    store.replace("persons", inputs.persons)
    mart = store.replace("mart", inputs.mart(by_number).select(*steps.MART_COLUMNS))
    store.replace("mart_checks", checks.mart_quality_checks(mart))
    return store


def phone_mart(spark: SparkSession, root: str) -> DataFrame:
    return build_phone_mart(spark, root).read("mart")


def phone_mart_by_number(spark: SparkSession, root: str) -> DataFrame:
    return build_phone_mart(spark, root, by_number=True).read("mart")


def mart_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return build_phone_mart(spark, root).read("mart_checks")


def customer_contact_summary(spark: SparkSession, root: str) -> DataFrame:
    return checks.customer_contact_summary(_Inputs(spark, root).mart(), REPORT_DAY)


def current_main_phone(spark: SparkSession, root: str) -> DataFrame:
    return checks.current_main_phone(_Inputs(spark, root).mart(), REPORT_DAY)


def unmatched_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Dropped contacts, written to a quarantine table."""
    inputs = _Inputs(spark, root)
    dropped = checks.unmatched_contacts(inputs.contacts, inputs.persons, inputs.bridge, MART_AS_OF)
    return TableStore(spark, new_workspace(spark, "contact_quarantine")).replace("quarantine", dropped)


def contact_source_coverage(spark: SparkSession, root: str) -> DataFrame:
    inputs = _Inputs(spark, root)
    return checks.contact_source_coverage(inputs.contacts, inputs.persons, inputs.bridge, MART_AS_OF)


def shared_phone_numbers(spark: SparkSession, root: str) -> DataFrame:
    return checks.shared_phone_numbers(_Inputs(spark, root).resolved())


def shared_phone_clusters(spark: SparkSession, root: str) -> DataFrame:
    resolved = _Inputs(spark, root).resolved().where(F.col("phone_num").isNotNull())
    return clusters(resolved, "counterparty_rk", "phone_num", CLUSTER_MAX_CUSTOMERS)


def approx_distinct_phone_numbers(spark: SparkSession, root: str) -> DataFrame:
    return checks.approx_distinct_numbers(_Inputs(spark, root).contacts)


def bridge_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    inputs = _Inputs(spark, root)
    return checks.bridge_integrity(inputs.bridge, inputs.parties, REPORT_DAY)


def counterparty_versions_at(spark: SparkSession, root: str) -> DataFrame:
    return checks.counterparty_versions_at(_Inputs(spark, root).parties, REPORT_DAY)


def counterparty_version_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return checks.counterparty_version_overlaps(_Inputs(spark, root).parties)


def bridge_match_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Masters proposed for local parties that the identity bridge leads nowhere."""
    inputs = _Inputs(spark, root)
    return matching.bridge_match_candidates(inputs.parties, inputs.contacts, inputs.bridge, REPORT_DAY)


def customer_profile_mart(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of current natural persons, written as a table that replaces the old one."""
    inputs = _Inputs(spark, root)
    links, accounts = (read_table(spark, root, t) for t in ("counterparty_x_account", "bank_account"))
    found = profiles.customer_profiles(inputs.parties, inputs.types, links, accounts, inputs.mart(), REPORT_DAY)
    return TableStore(spark, new_workspace(spark, "customer_profiles")).replace("customer_profiles", found)


def mart_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the phone mart over half a year: both builds are written, then compared."""
    inputs = _Inputs(spark, root)
    store = TableStore(spark, new_workspace(spark, "mart_versions"))
    old, new = (store.replace(f"mart_{at:%Y%m%d}", inputs.mart(as_of=at)) for at in (EARLIER_AS_OF, MART_AS_OF))
    return profiles.mart_version_diff(old, new)


def phone_holder_history(spark: SparkSession, root: str) -> DataFrame:
    """Who held which phone number when, written as a table that replaces the old one."""
    inputs = _Inputs(spark, root)
    found = profiles.phone_holders(inputs.parties, inputs.types, inputs.contacts, inputs.bridge)
    return TableStore(spark, new_workspace(spark, "phone_holders")).replace("phone_holders", found)
