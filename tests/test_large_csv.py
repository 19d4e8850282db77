"""One CSV file read in many pieces gives the same records wherever the pieces begin."""

from __future__ import annotations

import csv
import io

import pytest

from lakeload.sinks.csv_text import csv_lines
from lakeload.sources.large_csv import read_large_csv, split_large_csv

from .compare import assert_same_rows, spark_rows


@pytest.fixture
def pieces(spark):
    """A function that gives a session reading files in pieces of that many bytes."""

    def session(size: int, batch: int = 10_000):
        s = spark.newSession()
        s.conf.set("spark.sql.files.maxPartitionBytes", size)
        s.conf.set("spark.sql.files.openCostInBytes", 1)
        s.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        s.conf.set("spark.sql.shuffle.partitions", 2)
        return s

    return session


# Made-up records: every kind of line break, doubled quotes, blank lines, and fields longer than a piece.
TEXT = (
    'id,note\r\n1,"a\nb"\r\n\r\n2,"say ""hi""\n\n\n"\n3,\n\n4,"' + 'long\n"",' * 30 + '"\n5,"\r\n"\n6,plain\n7,"é \r\r"'
)


@pytest.mark.parametrize("size, batch", [(7, 10_000), (16, 1), (61, 3), (100_000, 2), (100_000, 10_000)])
def test_pieces_do_not_matter(pieces, tmp_path, size, batch):
    path = tmp_path / "export.csv"
    path.write_bytes(TEXT.encode())
    got = split_large_csv(pieces(size, batch), str(path)).orderBy("record_no").collect()
    want = [r for r in csv.reader(io.StringIO(TEXT, newline="")) if r]
    assert [r.record_no for r in got] == list(range(len(want)))
    assert [next(csv.reader(io.StringIO(r.record, newline=""))) for r in got] == want


@pytest.mark.parametrize("size", [50, 1000, 1_000_000])
def test_typed_values_survive(spark, pieces, tmp_path, size):
    # Made-up rows: NULL beside empty text, outer spaces, quotes, line breaks, exact numbers, NaN and old times.
    rows = spark.sql(
        """select * from values
        (9007199254740993L, 0.1D, 12345678.90BD, timestamp'1850-01-01 00:00:00.000001Z', ' a\r\n"b", ', array('x', null)),
        (null, double('NaN'), null, null, '', array()), (2L, double('-Infinity'), -0.01BD, timestamp'2025-03-30 02:30:00Z', null, null),
        (2L, -0.0D, 1.00BD, null, '\n\n\r', array('"')) as t(id, x, cost, at, `a note.`, tags)"""
    )
    text = "\n".join(r.value for r in csv_lines(rows.coalesce(1)).collect())
    path = tmp_path / "typed.csv"
    path.write_bytes(text.encode())
    got = read_large_csv(pieces(size), str(path), rows.schema)
    assert sorted(r.record_no for r in got.collect()) == [1, 2, 3, 4]
    assert got.drop("record_no").schema.simpleString() == rows.schema.simpleString()
    assert_same_rows(spark_rows(got.drop("record_no")), spark_rows(rows))


def test_wrong_files(spark, tmp_path):
    path = tmp_path / "wrong.csv"
    path.write_text("b,a\n1,x\n")
    schema = spark.createDataFrame([], "a string, b int").schema
    assert [tuple(r) for r in read_large_csv(spark, str(path), schema).collect()] == [(1, "x", 1)]
    path.write_text("b,a\n")
    assert read_large_csv(spark, str(path), schema).isEmpty()
    path.write_text("b,a\nno number,x\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_large_csv(spark, str(path), schema).collect()
    path.write_text("b,c\n1,x\n")
    with pytest.raises(ValueError, match="has the columns"):
        read_large_csv(spark, str(path), schema)
