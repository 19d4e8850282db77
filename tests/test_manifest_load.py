"""Loading from a manifest and the folder of CSV files that it names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from lakeload.jobs.common import new_store
from lakeload.jobs.manifest_load import load_from_manifest


def test_files_are_checked_landed_and_folded(spark, tmp_path):
    folder = tmp_path / "in" / "item"
    folder.mkdir(parents=True)
    (folder / "item_20250602_1.csv").write_text("id,v\n1,a\n,x\n")
    (folder / "item_20250602_2.csv").write_text('v,id\r\n"b,\nc",2\r\n')
    (folder / "item_20250603_3.csv").write_text("id,v,more\n1,z,z\n")
    (folder / "item_20250603_4.csv").write_text("id,v\n1,new\n2,d\n2,e\n")
    manifest = tmp_path / "feeds.yaml"
    manifest.write_text(
        "- {bronze_table: item, read_path: in/item/, file_type: csv, load_strategy: SCD-Type2, primary_keys: [id]}\n"
    )
    store = new_store(spark, "manifest-load-test")
    schema = T.StructType.fromDDL("id int, v string")
    report = load_from_manifest(spark, store, str(manifest), str(tmp_path), {"item": schema})
    first, second = dt.date(2025, 6, 2), dt.date(2025, 6, 3)
    assert {tuple(r) for r in report.collect()} == {
        ("item", first, 2, 0, 3, 1, 0, 2, 0, 2),
        ("item", second, 2, 1, 3, 2, 0, 1, 1, 3),
    }
    refused = store.read(store.bronze_table("refused_files")).collect()
    assert [(r.file_id.split("_")[-1], r.extra_columns) for r in refused] == [("3.csv", ["more"])]
    silver = store.read(store.silver_table("item")).collect()
    assert {(r.id, r.v, r.IsCurrent) for r in silver} == {(1, "a", 0), (1, "new", 1), (2, "b,\nc", 1)}
