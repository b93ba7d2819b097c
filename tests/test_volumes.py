"""What jobs shuffle, write and hold in memory: the hash of a change follows
from its other columns, so it neither travels nor lies in files.  The
indicators of a contact do not travel either."""

from __future__ import annotations

import datetime as _dt
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.columns import HASHED_COLUMNS
from ledgerloom.operators.activity import late_changes
from ledgerloom.operators.changes import LOG_COLUMNS, distinct_changes, event_time_history, with_hash
from ledgerloom.operators.contacts import SOURCE_FLAGS, TYPE_FLAGS, contact_features, resolve_contacts, select_individuals
from ledgerloom.operators.history import detect_delta, open_versions, stage_changes
from ledgerloom.operators.overlaps import overlapping_pairs
from ledgerloom.operators.reports import current_versions
from ledgerloom.operators.snapshots import states_at_snapshots
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_table
from tests.test_plans import _plan

AS_OF = _dt.datetime(2024, 4, 1)


@pytest.fixture(scope="module")
def log(spark):
    """A made-up log: 20,000 changes of 500 accounts."""
    n = F.col("id")
    at = F.timestamp_seconds(1_700_000_000 + n * 60)
    path = tempfile.mkdtemp(prefix="log-") + "/log"
    spark.range(20_000).select(
        (n % 500).alias("id"), F.lit("opened").alias("status_nm"), at.alias("create_dttm"), at.alias("update_dttm"),
        F.when(n < 500, "I").otherwise("U").alias("operation_type"), at.alias("updated_dttm"), (n * 3).alias("change_lsn"),
    ).write.parquet(path)
    return spark.read.parquet(path)


def _loaded(log):
    """The history after a first load of ``log``."""
    return open_versions(detect_delta(stage_changes(log), None, AS_OF), AS_OF)


def _shuffled_columns(df) -> set[str]:
    return set(re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", _plan(df)))))


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are when no side is small."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_hashes_are_not_shuffled_to_find_the_delta(log, no_broadcast):
    history = _loaded(log.where("change_lsn < 30000"))
    delta = detect_delta(stage_changes(log), history, AS_OF)
    shuffled = _shuffled_columns(delta)
    assert "change_lsn" in shuffled and not {"hash", "_join_key"} & shuffled
    assert delta.count() == 10_000


def test_a_hash_of_another_account_counts_only_for_known_accounts(spark, log):
    first = log.where("change_lsn = 0")
    history = _loaded(first.unionByName(log.where("change_lsn = 3")))
    same_content = first.withColumn("id", F.explode(F.expr("array(1L, 900L)")))  # account 1 is known, 900 is not
    assert [r.id for r in detect_delta(stage_changes(same_content), history, AS_OF).collect()] == [900]


def test_hashes_are_not_shuffled_to_build_the_history(log, no_broadcast):
    shuffled = _shuffled_columns(event_time_history(log))
    assert "change_lsn" in shuffled and "hash" not in shuffled


def test_hashes_are_not_shuffled_to_place_changes_between_snapshots(spark, log, no_broadcast):
    taken = spark.sql("SELECT TIMESTAMP_NTZ '2024-01-01 00:00:00' AS snapshot_dttm")
    assert "hash" not in _shuffled_columns(states_at_snapshots(log, taken))


def test_changes_are_dealt_out_before_copies_are_dropped(log):
    operators = re.findall(r"^\(\d+\) (\w+)", _plan(distinct_changes(log)), flags=re.M)
    assert operators.index("Exchange") < operators.index("HashAggregate")


def test_late_changes_need_one_shuffle_for_both_directions(log, no_broadcast):
    """Two of the sort orders would need the log dealt out once more."""
    assert _plan(late_changes(log)).count("Exchange hashpartitioning") <= 12


@pytest.mark.parametrize("rows", [stage_changes, lambda log: current_versions(_loaded(log), AS_OF)], ids=["stage", "current"])
def test_files_hold_no_hashes_but_tables_have_them(spark, log, rows):
    store = TableStore(spark, tempfile.mkdtemp(prefix="hashes-"))
    table = store.replace("changes", rows(log.where(F.col("operation_type") == "U")))
    assert spark.read.parquet(table.inputFiles()[0]).where("hash is not null").isEmpty()
    expected = with_hash(log.where("operation_type = 'U'")).select("change_lsn", "hash")
    assert table.select("change_lsn", "hash").exceptAll(expected).isEmpty() and table.count() == expected.count()
    assert set(HASHED_COLUMNS) < set(table.columns) and set(LOG_COLUMNS) < set(table.columns)


def test_contacts_are_shuffled_without_what_follows_from_their_columns(spark, tables, no_broadcast):
    parties, types, contacts, bridge = (
        read_table(spark, tables["odd"], t)
        for t in ("counterparty", "dict_counterparty_type_cd", "counterparty_contact", "counterparty_x_uniq_counterparty")
    )
    resolved = resolve_contacts(contact_features(contacts), select_individuals(parties, types), bridge, AS_OF)
    shuffled = _shuffled_columns(resolved)
    assert "contact_desc" in shuffled or "phone_num" in shuffled
    assert not {"_join_key", "good_flg", *(name for _, name in TYPE_FLAGS + SOURCE_FLAGS)} & shuffled


def test_versions_are_read_once_to_count_overlaps(spark, log, no_broadcast):
    plan = _plan(overlapping_pairs(log, ["id"], "create_dttm", "updated_dttm"))
    assert plan.count("FileScan parquet") + plan.count("Scan parquet") == 2  # in the tree, and in its details
    assert plan.count("Exchange hashpartitioning") + plan.count(") Exchange\n") == 2


def test_overlaps_equal_counting_pairs(spark):
    """Made-up intervals of a few accounts, one without an id, with repeats, missing ends and empty intervals."""
    rng = random.Random(3)
    start = _dt.datetime(2024, 1, 1)
    rows = [
        (rng.choice([1, 2, None]), start + _dt.timedelta(hours=rng.randrange(90)), rng.choice([None, *(start + _dt.timedelta(hours=h) for h in range(90))]))
        for _ in range(120)
    ]
    rows += rows[:30]
    expected = {}
    for key in (1, 2, None):
        own = [(s, e) for k, s, e in rows if k == key]
        proper = [(s, e) for s, e in own if e is not None and s < e]
        pairs = sum(a[0] < b[1] and b[0] < a[1] for i, a in enumerate(proper) for b in proper[:i])
        expected[key] = (pairs, len(own))
    found = overlapping_pairs(spark.createDataFrame(rows, "id long, s timestamp_ntz, e timestamp_ntz"), ["id"], "s", "e")
    assert {r.id: (r.overlapping_pairs, r.versions) for r in found.collect()} == expected
