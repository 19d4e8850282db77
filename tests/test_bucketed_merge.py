"""Silver tables in buckets: the same rows as plain folds, and files that stay. Small rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeload.functions.audit import RunClock
from lakeload.jobs.common import MEMBER, PRICE, new_store
from lakeload.jobs.folds import fold_feed
from lakeload.plans.bucketed import changed_buckets, fold_into_buckets, merge_into_buckets
from lakeload.plans.fold import batch_dates
from lakeload.plans.spec import LoadSpec

from .compare import assert_same_rows, spark_rows


@pytest.mark.parametrize(("feed", "buckets"), [(MEMBER, 3), (PRICE, 5)])
def test_buckets_hold_what_a_plain_fold_gives(spark, odd, feed, buckets):
    batches = feed.batches(spark, odd)
    days = [(d, batches.where(batches.batch_date == d)) for d in batch_dates(batches)[:4]]
    table, changed = fold_into_buckets(new_store(spark, "buckets"), feed.spec(batches), days, buckets)
    store, name, _ = fold_feed(spark, odd, feed, last=4)
    plain = store.read(name)
    assert_same_rows(spark_rows(table.read().select(*plain.columns)), spark_rows(plain))
    assert len(changed) == 4


def test_unchanged_buckets_keep_their_files_and_the_table_is_not_moved(spark):
    spec = LoadSpec("thing", "scd2", ["id"])
    rows = spark.createDataFrame([(i, f"v{i}") for i in range(200)], "id long, value string")
    day, later = dt.date(2025, 6, 2), RunClock.at_date(dt.date(2025, 6, 3))
    table, _ = fold_into_buckets(new_store(spark, "keep"), spec, [(day, rows)], 8)

    def files():
        found = table.read().select("id", "_metadata.file_path").withColumn("b", table.bucket())
        return {(r.b, r.file_path) for r in found.select("b", "file_path").distinct().collect()}

    before = files()
    edited = rows.where("id = 7").selectExpr("id", "'new' value").unionByName(rows.where("id between 20 and 90"))
    touched = merge_into_buckets(table, spec, edited, later)
    after = files()
    assert len(touched) == 1 and {f for f in before if f[0] not in touched} == {f for f in after if f[0] not in touched}
    assert {f for f in before if f[0] in touched}.isdisjoint(after)
    assert table.read().count() == 201 and changed_buckets(table, spec, edited, later) == []

    current = table.read().where("IsCurrent = 1")
    plan = current.join(edited.hint("merge"), "id", "full_outer")._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
