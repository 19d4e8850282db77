"""Columns whose type grows from batch to batch keep every value."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from lakeload.functions.widening import common_type
from lakeload.jobs.common import new_store
from lakeload.plans.fold import fold_widening_batches
from lakeload.plans.spec import LoadSpec

DAYS = [dt.date(2025, 1, n) for n in range(1, 9)]


def _batches(spark, *batches):
    """Made-up batches: the type of column `token` and its value by id."""
    return [
        (day, spark.createDataFrame(list(rows.items()), "id int, token string").selectExpr("id", f"cast(token as {kind}) token"))
        for day, (kind, rows) in zip(DAYS, batches, strict=False)
    ]


@pytest.mark.parametrize(
    "one, other, want",
    [
        ("int", "bigint", "bigint"), ("bigint", "double", "double"), ("float", "smallint", "double"), ("int", "void", "int"),
        ("decimal(12,2)", "int", "decimal(12,2)"), ("decimal(5,4)", "bigint", "decimal(23,4)"), ("array<string>", "array<string>", "array<string>"),
        ("decimal(38,0)", "decimal(5,4)", None), ("string", "int", None), ("date", "timestamp", None), ("decimal(5,1)", "double", None),
    ],
)
def test_common_type(spark, one, other, want):
    pair = T.DataType.fromDDL(f"a {one}, b {other}")
    for a, b in ((pair["a"], pair["b"]), (pair["b"], pair["a"])):
        if want:
            assert common_type(a.dataType, b.dataType).simpleString() == want
        else:
            with pytest.raises(ValueError, match="no common type"):
                common_type(a.dataType, b.dataType)


@pytest.mark.parametrize("strategy", ["upsert", "scd2", "insert_only"])
def test_values_survive(spark, strategy):
    store, spec = new_store(spark, "widen"), LoadSpec("item", strategy, ("id",))
    batches = _batches(
        spark,
        ("int", {1: "1", 2: "2"}),
        ("bigint", {1: "1", 2: "5000000000", 3: "7000000000"}),
        ("double", {1: "1", 3: "7000000000", 4: "0.5"}),
        ("int", {1: "1", 4: "4", 5: None}),
    )
    fold_widening_batches(store, spec, batches)
    table = spark.table(store.silver_table("item"))
    assert dict(table.dtypes)["token"] == "double"
    rows = table.where("IsCurrent = 1").collect() if strategy == "scd2" else table.collect()
    changed = {2: 2.0, 4: 0.5} if strategy == "insert_only" else {2: 5e9, 4: 4.0}
    assert {r.id: r.token for r in rows} == {1: 1.0, 3: 7e9, 5: None} | changed
    if strategy == "scd2":  # a new type alone opens no version
        assert {r.id: r.Start_Date for r in rows}[1] == DAYS[0]
        assert table.count() == 7


def test_widening_rewrites_no_file_and_rounds_nothing(spark):
    store, spec = new_store(spark, "widen-only"), LoadSpec("item", "upsert", ("id",))
    fold_widening_batches(store, spec, _batches(spark, ("bigint", {1: "9007199254740993", 2: "8"})))
    name = store.silver_table("item")
    folder, files = store.location(name), store.read(name).inputFiles()
    store.widen(name, {"token": T.DoubleType()})
    assert (store.location(name), store.read(name).inputFiles()) == (folder, files)
    assert store.read(name).where("id = 2").collect()[0].token == 8.0
    with pytest.raises(Exception, match="no double equals the bigint 9007199254740993"):
        fold_widening_batches(store, spec, _batches(spark, ("double", {2: "0.5"})))
    assert store.location(name) == folder


def test_renaming_is_finished_later(spark, monkeypatch):
    store, spec = new_store(spark, "widen-crash"), LoadSpec("item", "upsert", ("id",))
    batches = _batches(spark, ("int", {1: "1"}), ("bigint", {2: "2"}), ("int", {3: "3"}))
    fold_widening_batches(store, spec, batches[:1])
    with monkeypatch.context() as m:

        def die(name):
            raise RuntimeError("lost")

        m.setattr(store, "_take_name", die)
        with pytest.raises(RuntimeError, match="lost"):
            fold_widening_batches(store, spec, batches[1:2])
    fold_widening_batches(store, spec, batches[2:])
    assert {r.id for r in store.read(store.silver_table("item")).collect()} == {1, 2, 3}
