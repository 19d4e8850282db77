"""Physical plans of the merges: no Python evaluation, no nested-loop join, and
filters that reach the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeload.functions.audit import RunClock
from lakeload.jobs.common import MEMBER, PRICE, new_store
from lakeload.operators.cleaning import clean_batch
from lakeload.operators.gates import replay_report
from lakeload.operators.strategies import scd2, upsert
from lakeload.plans.fold import load_clean_batch
from lakeload.plans.spec import LoadSpec


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _first_two(spark, folder, feed, strategy):
    b = feed.batches(spark, folder)
    business = feed.business(b)
    dates = sorted(r[0] for r in b.select("batch_date").distinct().collect())[:2]
    day = [b.where(F.col("batch_date") == F.lit(d)).select(*business) for d in dates]
    store = new_store(spark, "plans")
    spec = LoadSpec(feed.name, strategy, feed.keys, business=tuple(business))
    load_clean_batch(store, spec, clean_batch(day[0], spec.keys, business), RunClock.at_date(dates[0]))
    target = store.read(store.qualify_target(spec.silver_name))
    return target, clean_batch(day[1], spec.keys, business), RunClock.at_date(dates[1])


def test_scd2_merge_plan(spark, sf0001):
    target, batch, clock = _first_two(spark, sf0001, MEMBER, "scd2")
    plan = _plan(scd2(target, batch, MEMBER.keys, clock).table())
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
    assert "EqualTo(IsCurrent,1)" in plan


def test_upsert_merge_plan(spark, sf0001):
    target, batch, clock = _first_two(spark, sf0001, PRICE, "upsert")
    plan = _plan(upsert(target, batch, PRICE.keys, clock).table())
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_batch_filter_reaches_scan(spark, sf0001):
    b = MEMBER.batches(spark, sf0001).where(F.col("batch_date") == F.lit(dt.date(2025, 6, 3)))
    assert "EqualTo(batch_date" in _plan(b)


def test_replay_guard_shuffles_no_text(spark, sf0001):
    target, batch, _ = _first_two(spark, sf0001, MEMBER, "scd2")
    report = replay_report(batch, target, MEMBER.keys, batch.columns)
    joined = report._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1]
    sides = [line for line in joined.splitlines() if "Project [" in line and "AS __" in line]
    assert len(sides) == 2 and all("xxhash64" in line and "full_name" not in line.split("xxhash64")[0] for line in sides)
