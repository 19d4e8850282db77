"""Validation writes its report first and then fails the job."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeload.jobs.common import new_store
from lakeload.jobs.reports import validate_feeds
from lakeload.operators.gates import GateFailed

DAY = dt.date(2025, 6, 2)


def _write(spark, folder, shipment_ids):
    folder.mkdir()
    tables = {
        "member_batches": ("batch_date date, member_id bigint", [(DAY, 1)]),
        "price_batches": ("batch_date date, store_id int, sku_code string", [(DAY, 1, "a")]),
        "shipment_batches": ("batch_date date, shipment_id bigint", [(DAY, i) for i in shipment_ids]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_failed_batch_is_reported_and_ends_the_job(spark, tmp_path):
    store = new_store(spark, "validation-test")
    assert validate_feeds(spark, _write(spark, tmp_path / "good", [1, 2]), store).count() == 3
    with pytest.raises(GateFailed):
        validate_feeds(spark, _write(spark, tmp_path / "bad", [1, 1, None]), store)
    report = {r.bronze_table: (r.rows, r.null_key_rows, r.excess_rows, r.passed) for r in store.read(store.bronze_table("validation")).collect()}
    assert report == {"member": (1, 0, 0, True), "price": (1, 0, 0, True), "shipment": (3, 1, 1, False)}
