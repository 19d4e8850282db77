"""Batches whose columns don't fit the silver table are refused whole."""

from __future__ import annotations

import datetime as dt

from lakeload.jobs.common import new_store
from lakeload.plans.fold import fold_fitting_batches
from lakeload.plans.spec import LoadSpec


def test_batch_with_other_columns_changes_nothing(spark):
    store = new_store(spark, "schema-gate-test")
    spec = LoadSpec("item", "scd2", ("id",))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    retyped = spark.createDataFrame([(1, 5)], "id int, v int")
    wider = spark.createDataFrame([(1, "x", "y")], "id int, v string, extra string")
    day = [dt.date(2024, 1, n) for n in range(1, 5)]
    assert fold_fitting_batches(store, spec, [(day[0], first)]) == {day[0]: []}
    name = store.qualify_target(spec.silver_name)
    folder = store.location(name)
    assert fold_fitting_batches(store, spec, [(day[1], retyped), (day[2], wider)]) == {day[1]: ["v"], day[2]: ["extra"]}
    assert store.location(name) == folder
    refused = store.read(store.silver_table("refused_columns")).collect()
    assert {(r.batch_date, r.column_name, r.batch_type, r.table_type) for r in refused} == {
        (day[1], "v", "int", "string"),
        (day[2], "extra", "string", None),
    }
    turned = spark.createDataFrame([("c", 1)], "v string, id int")
    assert fold_fitting_batches(store, spec, [(day[3], turned)]) == {day[3]: []}
    assert {(r.id, r.v, r.IsCurrent) for r in store.read(name).collect()} == {(1, "a", 0), (1, "c", 1), (2, "b", 1)}
