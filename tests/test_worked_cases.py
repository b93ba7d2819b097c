"""Hand-computed cases over small made-up logs."""

from __future__ import annotations

import datetime as _dt
import tempfile

from pyspark.sql import functions as F

from ledgerloom.plans.warehouse import incremental_refresh
from ledgerloom.schemas import ACCOUNT_CHANGES
from ledgerloom.sources.store import TableStore

UTC = _dt.timezone.utc


def _t(day: int, month: int = 1) -> _dt.datetime:
    return _dt.datetime(2024, month, day, tzinfo=UTC)


def test_three_scheduled_loads(spark):
    # Made up for the test: account 1 opened, blocked, reopened and deleted;
    # account 2 created with a NULL status and delivered twice.
    log = spark.createDataFrame(
        [
            (1, "opened", _t(5), _t(5), "I", _t(5), 1),
            (1, "blocked", _t(5), _t(12), "U", _t(12), 2),
            (1, "opened", _t(5), _t(15), "U", _t(15), 3),
            (1, "closed", _t(5), _t(15), "D", _t(25), 4),
            (2, None, _t(6), _t(6), "I", _t(6), 5),
            (2, None, _t(6), _t(6), "I", _t(6), 5),
        ],
        ACCOUNT_CHANGES,
    )
    cuts = [_dt.datetime(2024, 1, 10), _dt.datetime(2024, 1, 20), _dt.datetime(2024, 2, 1)]
    store = TableStore(spark, tempfile.mkdtemp(prefix="worked-"))
    history = incremental_refresh(store, log, cuts)

    def naive(ts):
        return ts.astimezone(UTC).replace(tzinfo=None)

    got = sorted(
        (r.change_lsn, naive(r.valid_from_dttm), naive(r.valid_to_dttm), r.deleted_flg) for r in history.collect()
    )
    open_end = _dt.datetime(2999, 12, 31, 23, 59, 59)
    second = _dt.timedelta(seconds=1)
    # Run 2 closes account 1's first version; run 3 closes all of account 1's
    # versions again, the already closed one included, and adds the tombstone.
    assert got == sorted([
        (1, cuts[0], cuts[2] - second, None),
        (2, cuts[1], cuts[2] - second, None),
        (3, cuts[1], cuts[2] - second, None),
        (4, cuts[2], open_end, "Y"),
        (5, cuts[0], open_end, None),
        (5, cuts[0], open_end, None),
    ])
    counts = {(r.run_no, r.step): r.row_count for r in store.read("row_counts").collect()}
    assert counts == {
        (1, "stage"): 3, (1, "delta"): 3, (1, "closed"): 0, (1, "opened"): 3,
        (2, "stage"): 5, (2, "delta"): 2, (2, "closed"): 1, (2, "opened"): 2,
        (3, "stage"): 6, (3, "delta"): 1, (3, "closed"): 3, (3, "opened"): 1,
    }


def test_phone_flags_ties_and_null_trust(spark):
    from ledgerloom.operators import contacts as steps
    from ledgerloom.schemas import (
        COUNTERPARTY, COUNTERPARTY_CONTACT, COUNTERPARTY_X_UNIQ_COUNTERPARTY, DICT_COUNTERPARTY_TYPE_CD,
    )

    d = _dt.date
    open_date = d(2999, 12, 31)
    # Made up for the test: one master person 100, known to a second system as 900.
    parties = spark.createDataFrame(
        [(100, "Person", 1, "MDMP", d(2020, 1, 1), open_date, "u", False, _dt.datetime(2020, 1, 1))], COUNTERPARTY
    )
    types = spark.createDataFrame([(1, "физическое лицо", "MDMP")], DICT_COUNTERPARTY_TYPE_CD)
    bridge = spark.createDataFrame([(900, 100, d(2020, 1, 1), open_date)], COUNTERPARTY_X_UNIQ_COUNTERPARTY)
    contacts = spark.createDataFrame(
        [
            (100, d(2023, 1, 1), open_date, "NotificPhone", "+7001", True, "GOOD", "MDMP"),
            (900, d(2023, 1, 1), open_date, "NotificPhone", "+7001", True, "GOOD", "WAYN"),
            (100, d(2022, 1, 1), open_date, "HomePhone", "+7002", None, "GOOD", "MDMP"),
            (100, d(2023, 1, 1), open_date, "NotificPhone", "+7003", True, "good_checked", "MDMP"),
        ],
        COUNTERPARTY_CONTACT,
    )
    flagged = steps.main_flags(
        steps.scored_contacts(parties, types, contacts, bridge, _dt.datetime(2024, 4, 1, 12))
    )
    got = {(r.phone_num, r.src_cd): (r.weight, r.duplication_flg, r.main_dup_flg, r.main_phone_flg)
           for r in flagged.collect()}
    assert got == {
        ("+7001", "MDMP"): (111551, 1, 1, 1),
        ("+7001", "WAYN"): (111451, 1, 0, 0),
        ("+7002", "MDMP"): (None, 0, 1, 0),
        ("+7003", "MDMP"): (111551, 0, 1, 1),
    }


def test_late_changes_at_any_distance(spark):
    """Made-up arrivals of one busy account, some a microsecond late and some for years, against counting pairs."""
    import random

    from ledgerloom.operators.activity import late_changes

    rng = random.Random(5)
    start = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)
    rows = []
    for lsn in range(400):
        late = rng.choice([0, 0, 0, 1, 2, 10**3, 10**6, 61 * 10**6, 4 * 3600 * 10**6, 900 * 86400 * 10**6])
        rows.append((7 if lsn % 5 else 8, "opened", start, start, "U", start + _dt.timedelta(microseconds=lsn * 700 - late), (lsn + 1) << 44))
    log = spark.createDataFrame(
        rows + rows[:20], "id long, status_nm string, create_dttm timestamp, update_dttm timestamp, operation_type string, updated_dttm timestamp, change_lsn long"
    )
    expected = {}
    for i, *_, at, lsn in rows:
        ahead = [other[5] for other in rows if other[0] == i and other[6] < lsn and other[5] > at]
        if ahead:
            expected[lsn] = (len(ahead), (max(ahead) - at).total_seconds())
    assert {r.change_lsn: (r.overtaken_by, r.max_lead_seconds) for r in late_changes(log).collect()} == expected


def test_many_snapshots_are_reconciled(spark, tables):
    """A snapshot every few minutes, more than a plan could list: each agrees with the log it is taken from."""
    from ledgerloom.operators.snapshots import next_snapshot

    taken = spark.range(30_000).select((F.lit(_dt.datetime(2024, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id") * 5)).alias("snapshot_dttm"))
    changes = spark.range(1000).select((F.lit(_dt.datetime(2023, 12, 31, 23)).cast("timestamp") + F.make_dt_interval(secs=F.col("id") * 7321)).alias("updated_dttm"))
    found = next_snapshot(changes, taken)
    seconds = F.unix_seconds("updated_dttm") - F.unix_seconds(F.lit("2024-01-01 00:00:00").cast("timestamp"))
    expected = F.greatest(F.lit(0), F.ceil(seconds / 300)) + 1
    assert found.count() == 1000 and found.where(F.col("_k0") != F.least(expected, F.lit(30_001))).count() == 0
