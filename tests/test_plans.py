"""Plan shape of the jobs: everything stays in JVM expressions (no Python
UDF evaluation), and no job pairs rows by a cartesian product or a nested
loop join."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerloom.plans import accounts, changelog, mart, snapshots

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

LAZY_JOBS = [
    changelog.event_time_history, changelog.apply_source_changes, changelog.account_lifecycle_summary,
    changelog.account_status_durations, changelog.daily_status_counts, changelog.id_reuse_report,
    changelog.status_transition_counts, changelog.late_change_report, changelog.hash_collision_report,
    changelog.weekday_operation_profile, changelog.current_versions_event_time,
    changelog.approx_change_interval_quantiles, changelog.reopened_accounts_ordered,
    mart.contact_features, mart.resolved_contacts, mart.main_phone_flags, mart.contact_source_coverage,
    mart.shared_phone_numbers, mart.counterparty_version_overlaps, mart.bridge_integrity_check,
    accounts.accounts_as_of, accounts.account_number_check, accounts.dictionary_coverage_check,
    accounts.link_integrity_check, accounts.accounts_per_counterparty, accounts.check_constraints,
    snapshots.snapshot_log_reconciliation,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_udf_or_pairing(spark, tables, job):
    df = job(spark, tables["sf0.001"])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert not [op for op in FORBIDDEN if op in plan], plan[:2000]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, tables):
    persons = _plan(mart.select_individuals(spark, tables["sf0.001"]))
    assert "EqualTo(src_cd,MDMP)" in persons
    assert "counterparty_name" not in persons.split("ReadSchema:")[1].splitlines()[0]
    counts = _plan(accounts.branch_currency_account_counts(spark, tables["sf0.001"]))
    assert "LessThanOrEqual(effective_from_date,2023-07-01)" in counts
    read = counts.split("ReadSchema:")[1].splitlines()[0]
    assert "account_type" not in read and "processed_dttm" not in read
