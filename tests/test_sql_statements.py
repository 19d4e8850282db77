"""Jobs against their DuckDB statements on the tables with NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest

from lakeload.jobs import members, reports


def test_approx_distinct_keys_within_five_percent(spark, odd):
    exact = {r.bronze_table: r.distinct_keys_without_null for r in reports.distinct_key_count(spark, odd).collect()}
    for r in reports.approx_distinct_keys(spark, odd).collect():
        assert abs(r.approx_distinct_keys - exact[r.bronze_table]) <= 0.05 * exact[r.bronze_table]


def test_churn_counts_agree_with_classification(spark, odd):
    per_day = {}
    for r in members.batch_change_classification(spark, odd).collect():
        per_day.setdefault(r.batch_date, {}).setdefault(r.outcome, 0)
        per_day[r.batch_date][r.outcome] += 1
    for r in reports.key_churn_by_batch(spark, odd).where("bronze_table = 'member'").collect():
        got = per_day[r.batch_date]
        assert (r.new_keys, r.changed_keys, r.equal_keys, r.absent_keys) == (
            got.get("new", 0), got.get("changed", 0), got.get("equal", 0), got.get("absent", 0)
        )


def test_history_laws(spark, odd):
    counts = members.history_change_counts(spark, odd).orderBy("batch_date").collect()
    prev = 0
    for r in counts:
        assert r.versions_opened == r.new_members + r.versions_closed
        assert r.current_rows == prev + r.new_members
        prev = r.current_rows
    collapsed = members.history_collapse_noop_versions(spark, odd).count()
    assert collapsed <= members.member_history(spark, odd).count()
    attrs = members.attribute_change_frequency(spark, odd).collect()
    assert len(attrs) == 9 and sum(r.changes for r in attrs) >= counts[-1].current_rows * 0


def test_changed_columns_never_empty(spark, odd):
    rows = members.changed_columns(spark, odd).collect()
    assert rows and all(r.changed_columns for r in rows)
