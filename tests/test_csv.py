"""CSV dialect, feed-text parsing and exact round trips."""

from __future__ import annotations

import csv
import datetime as dt
import io

from lakeload.jobs import roundtrip
from lakeload.jobs.common import source
from lakeload.sinks.archive import archive, read_archive

from .compare import assert_same_rows, spark_rows


def test_documents_round_trip_is_exact(spark, sf001):
    docs = source(spark, sf001, "documents")
    assert_same_rows(spark_rows(roundtrip.documents_csv_round_trip(spark, sf001)), spark_rows(docs))


def test_pages_round_trip_is_exact(spark, sf001):
    pages = source(spark, sf001, "pages")
    assert_same_rows(spark_rows(roundtrip.pages_csv_round_trip(spark, sf001)), spark_rows(pages))


def test_events_archive_round_trip_is_exact(spark, odd):
    events = source(spark, odd, "events")
    assert_same_rows(spark_rows(roundtrip.events_archive_round_trip(spark, odd)), spark_rows(events))


def test_shipment_archive_round_trip_is_exact(spark, odd):
    ships = source(spark, odd, "shipment_batches")
    assert_same_rows(spark_rows(roundtrip.archive_round_trip(spark, odd)), spark_rows(ships))


def test_odd_text_values_round_trip(spark):
    # Made-up rows for the test: outer spaces, empty text, NULL, quotes, CRLF.
    rows = [(1, "  lead", "", None), (2, "trail ", " ", 'say "hi"'), (3, "a,b\r\nc", "\\", "\t")]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string")
    back = roundtrip.csv_round_trip(spark, df, "odd-text")
    assert_same_rows(spark_rows(back), spark_rows(df))


def _python_parse(text: str):
    """Independent parse with the csv module (no outer spaces in these files)."""
    records = list(csv.reader(io.StringIO(text, newline="")))
    header, data = records[0], records[1:]
    out = []
    for i, rec in enumerate(data, start=1):
        for j, name in enumerate(header):
            v = rec[j].strip() if j < len(rec) else None
            out.append((i, name, v if v != "" else None))
    return out


def test_round_trip_under_other_settings(spark):
    # Made-up rows: both hours named 02:30 on the night the clocks go back, and a NULL in a lone column.
    zone, most = spark.conf.get("spark.sql.session.timeZone"), "spark.sql.files.maxRecordsPerFile"
    times = spark.sql("select id, timestamp_seconds(1761435000 + id * 1800) as at from range(40)")
    lone = spark.createDataFrame([("a",), (None,), ("",)], "only string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        spark.conf.set(most, 7)
        for df, label in ((times, "autumn"), (lone, "lone")):
            assert_same_rows(spark_rows(roundtrip.csv_round_trip(spark, df, label)), spark_rows(df))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.unset(most)


def test_archives_are_compressed_and_read_back(spark, tmp_path):
    rows = spark.createDataFrame([(1, 'a "b"\nc'), (2, ""), (3, None)], "id int, v string")
    archive(rows, str(tmp_path), "things", dt.date(2025, 6, 1))
    files = [f.name for f in tmp_path.rglob("part-*")]
    assert files and all(f.endswith(".gz") for f in files)
    found = read_archive(spark, str(tmp_path), "things", rows.schema).collect()
    assert sorted((str(r.batch_date), r.id, r.v) for r in found) == [("2025-06-01", 1, 'a "b"\nc'), ("2025-06-01", 2, ""), ("2025-06-01", 3, None)]
