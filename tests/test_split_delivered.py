"""Rows that can't be loaded, told apart by conflicts that were found and written before."""

from __future__ import annotations

from lakeload.jobs.common import new_store
from lakeload.operators.cleaning import conflicting_keys, split_delivered


def test_few_conflicts_go_to_the_rows_of_the_batches(spark):
    rows = [("a", 1, "x"), ("a", 1, "y"), ("a", 2, "x"), ("a", 2, "x"), ("b", 1, "x"), ("b", None, "x")]
    batches = spark.createDataFrame(rows, "batch_date string, id int, v string")
    store = new_store(spark, "test-conflicts")
    name = store.bronze_table("conflicts")
    store.replace(name, conflicting_keys(batches, ["id"], ["id", "v"]))
    loadable, set_aside = split_delivered(batches, ["id"], store.read(name))
    assert sorted(map(tuple, loadable.collect())) == [("a", 2, "x"), ("a", 2, "x"), ("b", 1, "x")]
    assert {tuple(r) for r in set_aside.collect()} == {("a", 1, "x", "conflicting_key"), ("a", 1, "y", "conflicting_key"), ("b", None, "x", "null_key")}
    assert "hashpartitioning" not in loadable._jdf.queryExecution().executedPlan().toString()
