"""The batch folds against DuckDB statements and against their one-pass rebuilds."""

from __future__ import annotations

import pytest

from lakeload.jobs import folds, members
from lakeload.jobs.common import MEMBER, PRICE, SHIPMENT
from lakeload.jobs.sql import statement
from lakeload.operators import history as H

from .compare import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_member_scd2_fold_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = spark_rows(folds.scd2_fold_batches(spark, folder))
    assert_same_rows(got, duck_rows(statement("member_scd2_history"), folder))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_price_upsert_fold_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = spark_rows(folds.upsert_fold_batches(spark, folder))
    assert_same_rows(got, duck_rows(statement("price_upsert_state"), folder))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_shipment_insert_only_fold_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = spark_rows(folds.insert_only_fold_batches(spark, folder))
    assert_same_rows(got, duck_rows(statement("shipment_insert_only_state"), folder))


def test_one_pass_rebuilds_equal_folds(spark, odd):
    m = MEMBER.batches(spark, odd)
    assert_same_rows(
        spark_rows(H.scd2_history(m, MEMBER.keys, MEMBER.business(m))),
        spark_rows(folds.scd2_fold_batches(spark, odd)),
    )
    p = PRICE.batches(spark, odd)
    assert_same_rows(
        spark_rows(H.upsert_state(p, PRICE.keys, PRICE.business(p))),
        spark_rows(folds.upsert_fold_batches(spark, odd)),
    )
    s = SHIPMENT.batches(spark, odd)
    assert_same_rows(
        spark_rows(H.insert_only_state(s, SHIPMENT.keys, SHIPMENT.business(s))),
        spark_rows(folds.insert_only_fold_batches(spark, odd)),
    )


def test_scd2_fold_laws(spark, odd):
    hist = members.member_history(spark, odd)
    per_key = hist.groupBy("member_id").agg({"IsCurrent": "sum"}).collect()
    assert all(r[1] == 1 for r in per_key)
    rows = hist.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.member_id, []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r.Start_Date)
        for a, b in zip(versions, versions[1:]):
            assert a.End_Date == b.Start_Date
