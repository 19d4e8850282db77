"""The quarantine load merges the clean rows that it has just written to bronze."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeload.jobs.common import MEMBER, new_store
from lakeload.operators.cleaning import repeated_keys, split_batch, split_repeated
from lakeload.plans import daily
from lakeload.plans.spec import LoadSpec


def test_clean_rows_are_read_back_from_bronze(spark, monkeypatch):
    rows = [(dt.date(2025, 6, 1), 1, "x"), (dt.date(2025, 6, 1), 1, "x"), (dt.date(2025, 6, 1), 2, "x"), (dt.date(2025, 6, 1), 2, "y")]
    files = []
    load = daily.load_clean_batch
    monkeypatch.setattr(daily, "load_clean_batch", lambda store, spec, clean, clock: files.append(clean.inputFiles()) or load(store, spec, clean, clock))
    store = new_store(spark, "test-quarantine")
    feed = daily.FeedInput(LoadSpec("things", "upsert", ["id"]), spark.createDataFrame(rows, "batch_date date, id int, v string"))
    report, = daily.run_daily(spark, store, [feed], f"{store.root}/archive", mode="quarantine")
    assert (report.rows_quarantined, report.repeats_dropped, report.silver_rows) == (2, 1, 1)
    assert files[0] and all(store.bronze in f for f in files[0])


def test_loadable_rows_of_a_split_are_shuffled_once(spark, sf0001):
    batch = MEMBER.batches(spark, sf0001)
    split = split_batch(batch, MEMBER.keys, MEMBER.business(batch), carry=["source_file"])
    plan = split.clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_only_rows_with_repeated_keys_are_compared(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "z"), (3, None), (3, None), (4, "d")]
    batch = spark.createDataFrame(rows, "id int, v string")
    few = F.broadcast(repeated_keys(batch, ["id"]).persist())
    split = split_repeated(batch, ["id"], ["id", "v"], [], few)
    assert sorted(map(tuple, split.clean.collect())) == [(1, "a"), (3, None), (4, "d")]
    assert split.per_key.count() == 3 and sorted(map(tuple, split.conflicts.collect())) == [(2,)]
    assert {tuple(r) for r in split.quarantine.collect()} == {(None, "z", "null_key"), (2, "b", "conflicting_key"), (2, "c", "conflicting_key")}


def test_counts_of_a_batch_with_every_kind_of_repeat(spark, monkeypatch):
    day = dt.date(2025, 6, 1)
    keys = [(1, "a"), (1, "a"), (1, "a"), (2, "b"), (2, "b"), (2, "c"), (None, "z"), (None, "z"), (3, "d")]
    for few in (100, 0):  # with and without sending the repeated keys to every task
        monkeypatch.setattr(daily, "FEW_KEYS", few)
        store = new_store(spark, "test-repeats")
        feed = daily.FeedInput(LoadSpec("things", "insert_only", ["id"]), spark.createDataFrame([(day, *k) for k in keys], "batch_date date, id int, v string"))
        report, = daily.run_daily(spark, store, [feed], f"{store.root}/archive", mode="quarantine")
        assert (report.rows_in, report.rows_quarantined, report.repeats_dropped, report.silver_rows) == (9, 3, 4, 2)
