"""History from files that keep arriving, late files brought in, and silver rebuilt from the archive."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeload.jobs.common import MEMBER, new_store
from lakeload.jobs.recovery import rebuild_history_from_archive
from lakeload.jobs.sql import statement
from lakeload.plans.fold import fold_batches
from lakeload.plans.spec import LoadSpec
from lakeload.session import run_folder
from lakeload.streaming.feed_history import FILES, FileFeed

from .compare import assert_same_rows, duck_rows, spark_rows

DAYS = [dt.date(2025, 6, d) for d in (2, 3, 4)]
# Deliveries made up for the test: (batch date, rows as id -> value), in landing order.
DELIVERIES = [
    (DAYS[0], {1: "a", 2: "a", 3: "a", 9: "same"}),
    (DAYS[1], {1: "b", 9: "same"}),
    (DAYS[0], {2: "late", 4: "late"}),  # too late: a file of the next day is there
    (DAYS[1], {2: "b", 1: "b"}),
    (DAYS[1], {2: "b", 1: "b"}),  # delivered twice
    (DAYS[2], {1: "a", 3: "c"}),
    (DAYS[2], {3: "other", 5: "new"}),  # disagrees with the file before on 3
    (DAYS[1], {3: "late"}),
]


def _files(spark, numbers):
    rows = []
    for n in numbers:
        day, values = DELIVERIES[n]
        content = "value,extra,id\r\n" + "".join(f'"{v}",x,{k}\r\n' for k, v in values.items())
        rows.append((n, "thing", f"{n}.csv", day, dt.datetime(2025, 6, 10, n), content))
    return spark.createDataFrame(rows, FILES)


def _folded(spark, spec, numbers):
    rows = [(DELIVERIES[n][0], k, v) for n in numbers for k, v in DELIVERIES[n][1].items()]
    store = new_store(spark, "expected")
    fold_batches(store, spec, spark.createDataFrame(rows, "batch_date date, id long, value string"))
    return spark_rows(store.read(store.qualify_target(spec.silver_name)))


@pytest.mark.parametrize("legs", [[range(8)], [[0, 1], [2, 3], [4, 5], [6], [7]]])
def test_arrivals_do_not_change_the_history_and_late_files_can_be_brought_in(spark, legs):
    spec = LoadSpec("thing", "scd2", ["id"])
    fields = spark.createDataFrame([], "id long, value string").schema
    run = run_folder(spark, "files")
    feed = FileFeed(new_store(spark, "files"), spec, fields, f"{run}/landing", f"{run}/checkpoint")
    for leg in legs:
        _files(spark, leg).repartition(2).write.mode("append").parquet(feed.landing)
        name = feed.load_arrived(files_per_batch=1)
    assert_same_rows(spark_rows(feed.store.read(name)), _folded(spark, spec, [0, 1, 3, 4, 5, 6]))
    assert {r.file_id for r in feed.store.read(feed.late_table).collect()} == {2, 7}

    whole = _folded(spark, spec, range(8))
    assert_same_rows(spark_rows(feed.store.read(feed.restate_late())), whole)
    assert_same_rows(spark_rows(feed.store.read(feed.restate_late())), whole)
    feed.load_arrived()
    assert_same_rows(spark_rows(feed.store.read(name)), whole)


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_history_rebuilt_from_the_archive(spark, odd, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rebuilt = rebuild_history_from_archive(spark, odd)
        rebuilt.write.parquet(path := run_folder(spark, "rebuilt"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert MEMBER.keys[0] in rebuilt.columns
    assert_same_rows(spark_rows(spark.read.parquet(path)), duck_rows(statement("member_scd2_history"), odd))
