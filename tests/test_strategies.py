"""Hand-sized cases for the three strategies and their legacy switches.

The rows are made up for the test: ids 1-5 with a city, over three daily runs.
"""

from __future__ import annotations

import datetime as dt

import pytest

from lakeload.functions.audit import RunClock
from lakeload.jobs.common import new_store
from lakeload.operators.cleaning import clean_batch, split_batch
from lakeload.operators.gates import GateFailed, enforce, key_report, replay_report, schema_report
from lakeload.operators.strategies import scd2
from lakeload.plans.fold import fold_batches
from lakeload.plans.spec import LoadSpec

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
DAYS = {
    D1: [(1, "Oslo"), (2, "Rome"), (3, "Bern"), (4, None)],
    D2: [(1, "Oslo"), (2, "Lima"), (4, "Kyiv"), (5, "Doha")],
    D3: [(1, "Oslo"), (2, "Rome"), (4, "Kyiv"), (5, None)],
}


def _days(spark):
    return [(d, spark.createDataFrame(rows, "id int, city string")) for d, rows in DAYS.items()]


def _load(spark, strategy, **kw):
    store = new_store(spark, "hand")
    spec = LoadSpec("city", strategy, ("id",))
    fold_batches(store, spec, _days(spark), **kw)
    return store.read(store.qualify_target(spec.silver_name))


def _live(df, strategy):
    if strategy == "scd2":
        df = df.where("IsCurrent = 1")
    return {r.id: r.city for r in df.collect()}


def test_scd2_after_three_days(spark):
    got = {tuple(r) for r in _load(spark, "scd2").collect()}
    expected = set(
        [
            (1, "Oslo", D1, None, 1, 20240101),
            (2, "Rome", D1, D2, 0, 20240102),
            (2, "Lima", D2, D3, 0, 20240103),
            (2, "Rome", D3, None, 1, 20240103),
            (3, "Bern", D1, None, 1, 20240101),
            (4, None, D1, D2, 0, 20240102),
            (4, "Kyiv", D2, None, 1, 20240102),
            (5, "Doha", D2, D3, 0, 20240103),
            (5, None, D3, None, 1, 20240103),
        ]
    )
    assert got == expected


@pytest.mark.parametrize(
    "strategy,kw,live,total",
    [
        ("scd2", {}, {1: "Oslo", 2: "Rome", 3: "Bern", 4: "Kyiv", 5: None}, 9),
        ("scd2", {"null_safe": False, "match_history": True}, {1: "Oslo", 2: "Lima", 3: "Bern", 4: None, 5: "Doha"}, 6),
        ("upsert", {}, {1: "Oslo", 2: "Rome", 3: "Bern", 4: "Kyiv", 5: None}, 5),
        ("upsert", {"null_safe": False}, {1: "Oslo", 2: "Rome", 3: "Bern", 4: None, 5: "Doha"}, 5),
        ("insert_only", {}, {1: "Oslo", 2: "Rome", 3: "Bern", 4: None, 5: "Doha"}, 5),
    ],
)
def test_live_values_after_three_days(spark, strategy, kw, live, total):
    kw = {k: v for k, v in kw.items() if strategy != "insert_only"}
    df = _load(spark, strategy, **kw)
    assert _live(df, strategy) == live
    assert df.count() == total


def test_upsert_audit_columns(spark):
    rows = {r.id: r for r in _load(spark, "upsert").collect()}
    def midnight(d):
        return dt.datetime(d.year, d.month, d.day)

    assert rows[2].Created_Date.replace(tzinfo=None) == midnight(D1)
    assert rows[2].Updated_Date.replace(tzinfo=None) == midnight(D3)
    assert rows[2].JobrunID == 20240101
    assert rows[5].Created_Date.replace(tzinfo=None) == midnight(D2)
    assert rows[3].Updated_Date.replace(tzinfo=None) == midnight(D1)


def test_composite_keys_that_glue_alike_stay_apart(spark):
    store = new_store(spark, "glue")
    spec = LoadSpec("p", "scd2", ("a", "b"))
    b1 = spark.createDataFrame([(1, "23", "x"), (12, "3", "y")], "a int, b string, v string")
    b2 = spark.createDataFrame([(1, "23", "x2"), (12, "3", "y")], "a int, b string, v string")
    fold_batches(store, spec, [(D1, b1), (D2, b2)])
    hist = store.read("%s.p" % store.silver)
    assert hist.where("a = 12").count() == 1
    assert hist.where("a = 1").count() == 2


def test_cleaning_collapses_identical_and_drops_conflicts(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "z"), (3, None), (3, None)]
    df = spark.createDataFrame(rows, "id int, v string")
    assert {tuple(r) for r in clean_batch(df, ["id"]).collect()} == {(1, "a"), (3, None)}
    split = split_batch(df, ["id"])
    reasons = {(r.id, r.v, r.reason) for r in split.quarantine.collect()}
    assert reasons == {(None, "z", "null_key"), (2, "b", "conflicting_key"), (2, "c", "conflicting_key")}


def test_key_only_table_inserts_and_never_expires(spark):
    store = new_store(spark, "keys-only")
    spec = LoadSpec("k", "scd2", ("id",))
    b1 = spark.createDataFrame([(1,), (2,)], "id int")
    b2 = spark.createDataFrame([(2,), (3,)], "id int")
    fold_batches(store, spec, [(D1, b1), (D2, b2)])
    hist = store.read("%s.k" % store.silver)
    assert hist.count() == 3 and hist.where("IsCurrent = 1").count() == 3


def test_key_not_first_keeps_column_order(spark):
    store = new_store(spark, "order")
    spec = LoadSpec("o", "scd2", ("id",))
    b1 = spark.createDataFrame([("Oslo", 1)], "city string, id int")
    b2 = spark.createDataFrame([("Rome", 1)], "city string, id int")
    fold_batches(store, spec, [(D1, b1), (D2, b2)])
    hist = store.read("%s.o" % store.silver)
    assert hist.columns[:2] == ["city", "id"]
    assert {(r.city, r.IsCurrent) for r in hist.collect()} == {("Oslo", 0), ("Rome", 1)}


def test_key_gates(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "c")], "id int, v string")
    r = key_report(df, ["id"]).collect()[0]
    assert (r.rows, r.null_key_rows, r.excess_rows, r.passed) == (4, 2, 2, False)
    with pytest.raises(GateFailed):
        enforce(key_report(df, ["id"]))
    with pytest.raises(ValueError):
        key_report(df, ["ID"])
    empty = key_report(df.limit(0), ["id"]).collect()[0]
    assert (empty.rows, empty.passed) == (0, True)


def test_replay_guard(spark):
    silver = spark.createDataFrame([(1, "Oslo"), (2, None)], "id int, city string")
    same = spark.createDataFrame([(1, "Oslo"), (2, None), (2, None)], "id int, city string")
    r = replay_report(same, silver, ["id"], ["id", "city"]).collect()[0]
    assert (r.rows_in, r.already_loaded_rows, r.passed) == (3, 3, False)
    one_new = same.union(spark.createDataFrame([(3, "Bern")], "id int, city string"))
    assert replay_report(one_new, silver, ["id"], ["id", "city"]).collect()[0].passed
    assert not replay_report(same.limit(0), silver, ["id"], ["id", "city"]).collect()[0].passed


def test_replay_guard_compares_nulls_nested_values_and_other_types(spark):
    types = "id int, n {}, x double, a string, b string, tags array<string>"
    held = [(1, 5, 0.0, "a", None, ["t"]), (2, 5, 1.0, "a", None, ["t"]), (3, 5, 1.0, "a", "b", ["t"])]
    sent = [(1, 5, -0.0, "a", None, ["t"]), (2, 5, 1.0, None, "a", ["t"]), (3, 5, 1.0, "a", "b", ["t", None])]
    batch, silver = spark.createDataFrame(sent, types.format("int")), spark.createDataFrame(held, types.format("long"))
    r = replay_report(batch, silver, ["id"], batch.columns).collect()[0]
    assert (r.rows_in, r.already_loaded_rows, r.passed) == (3, 1, True)


def test_schema_gate(spark):
    table = spark.createDataFrame([], "id int, city string, extra string").schema
    ok = spark.createDataFrame([], "city string, id int")
    assert all(r.passed for r in schema_report(ok, table).collect())
    wider = spark.createDataFrame([], "id bigint, city string, more int")
    failed = {r.column_name for r in schema_report(wider, table).collect() if not r.passed}
    assert failed == {"id", "more"}


def test_backdated_batch_raises(spark):
    target = scd2(None, spark.createDataFrame([(1, "Oslo")], "id int, city string"), ["id"], RunClock.at_date(D2)).table()
    later = spark.createDataFrame([(1, "Rome")], "id int, city string")
    with pytest.raises(Exception):
        scd2(target, later, ["id"], RunClock.at_date(D1)).table().collect()
