"""Daily batches that arrive as a stream of files. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from lakeload.jobs.common import new_store
from lakeload.plans.fold import fold_batches
from lakeload.plans.spec import LoadSpec
from lakeload.session import run_folder
from lakeload.streaming.loaders import late_rows, stream_fold

from .compare import assert_same_rows, spark_rows

DAYS = [dt.date(2025, 6, d) for d in (2, 3, 4)]


def test_dates_in_several_files_with_restart_and_late_rows(spark):
    rows = [(day, key, f"{key}-{day.day if key % 3 == 0 else 0}") for day in DAYS for key in range(30)]
    batches = spark.createDataFrame(rows, "batch_date date, id long, value string")
    spec = LoadSpec("thing", "scd2", ["id"])
    run = run_folder(spark, "test-stream")
    landing, checkpoint = f"{run}/landing", f"{run}/checkpoint"
    store = new_store(spark, "test-stream")

    def arrive(df, files):
        df.repartition(files).write.mode("append").parquet(landing)

    arrive(batches.where("batch_date < '2025-06-04'"), 5)
    stream_fold(spark, landing, batches.schema, store, spec, checkpoint, files_per_batch=2)
    late = spark.createDataFrame([(DAYS[0], 99, "late"), (dt.date(2025, 6, 1), 98, "older")], batches.schema)
    arrive(late, 1)
    arrive(batches.where("batch_date = '2025-06-04'"), 3)
    name = stream_fold(spark, landing, batches.schema, store, spec, checkpoint, files_per_batch=2)

    whole = new_store(spark, "test-whole")
    fold_batches(whole, spec, batches)
    assert_same_rows(spark_rows(store.read(name)), spark_rows(whole.read(whole.qualify_target(spec.silver_name))))
    set_aside = late_rows(spark, batches.schema, store, spec, checkpoint)
    assert {(r.id, r.reason) for r in set_aside.collect()} == {(99, "date already loaded"), (98, "later date already loaded")}

    stream_fold(spark, landing, batches.schema, store, spec, checkpoint)
    assert store.read(name).count() == whole.read(whole.qualify_target(spec.silver_name)).count()
