"""Read one CSV file of any size with many tasks, quoted line breaks included.

Spark's text source hands each task a byte range of the file as lines. Whether a line break ends a record depends
on all quotes before it: it does if their number is even. So the file is read first to count each
range's quotes, and the records that start in it if the range begins outside or inside quotes. Running sums over the
ranges then tell which of the two holds, and the number of each range's first record. The second
read cuts the lines into records. Only records that reach over a range's or batch's end are shuffled, to be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.columns import col
from lakeload.sinks.csv_text import restore_types, text_schema
from lakeload.sources.csv_files import DIALECT, TIMESTAMP_FORMAT, TIMESTAMP_NTZ_FORMAT

_PARSE_OPTIONS = {k: v for k, v in DIALECT.items() if k not in ("header", "mode")} | {
    "mode": "FAILFAST",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}


@dataclass(frozen=True)
class _Lines:
    """Consecutive lines of one range; `quotes` and `filled` hold a value per line."""

    start: int
    text: pa.Array
    quotes: np.ndarray
    filled: np.ndarray


def _by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[_Lines]:
    for batch in batches:
        starts = batch.column("start").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(starts)) + 1), len(starts)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a < b:
                text = batch.column("value").slice(a, b - a)
                quotes = pc.count_substring(text, '"').to_numpy(zero_copy_only=False).astype(np.int64)
                blank = pc.is_in(text, value_set=pa.array(["", "\r"], text.type)).to_numpy(zero_copy_only=False)
                yield _Lines(int(starts[a]), text, quotes, ~blank)


def _outside(lines: _Lines, quotes_before: int) -> np.ndarray:
    """Whether each line begins outside quotes."""
    return (quotes_before + np.cumsum(lines.quotes) - lines.quotes) % 2 == 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per portion of a range: its quotes, and the records starting in it by how the range begins."""
    start, quotes = -1, 0
    for lines in _by_range(batches):
        if lines.start != start:
            start, quotes = lines.start, 0
        even = _outside(lines, quotes)
        counts = [start, int(lines.quotes.sum()), int((even & lines.filled).sum()), int((~even & lines.filled).sum())]
        quotes += counts[1]
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in counts], ["start", "quotes", "if_outside", "if_inside"])


@dataclass(frozen=True)
class _Cutter:
    """Cuts lines into records, given the quotes and records before each range.

    Yields the records that lie within one batch whole, or else (`broken`) the parts of all others.
    """

    starts: np.ndarray
    quotes: np.ndarray
    records: np.ndarray
    broken: bool

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, part, quotes, records = -1, 0, 0, 0
        for lines in _by_range(batches):
            if lines.start != start:
                start, part = lines.start, 0
                at = int(np.searchsorted(self.starts, start))
                quotes, records = int(self.quotes[at]), int(self.records[at])
            outside = _outside(lines, quotes)
            quotes += int(lines.quotes.sum())
            first = np.flatnonzero(outside)
            number = records + np.cumsum(lines.filled[first]) - 1
            whole = lines.filled[first]
            kept = whole.copy()
            if not outside[0]:  # the record before goes on
                first, number = np.append(0, first), np.append(records - 1, number)
                kept, whole = np.append(True, kept), np.append(False, whole)
            records = max(records, int(number[-1]) + 1)
            if quotes % 2:
                whole[-1] = False
            kept &= ~whole if self.broken else whole
            groups = pa.ListArray.from_arrays(pa.array(np.append(first, len(lines.text)), pa.int32()), lines.text)
            text = pc.binary_join(groups.filter(pa.array(kept)), "\n")
            number = pa.array(number[kept].astype(np.int64))
            place = [pa.array(np.full(len(text), v, np.int64)) for v in (start, part)]
            part += 1
            yield pa.RecordBatch.from_arrays([number, *place, text], ["record_no", "start", "part", "record"])


def split_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of one CSV file, as text: ``record_no`` (0 for the header) and ``record``.

    A byte range is at most ``spark.sql.files.maxPartitionBytes`` long. The driver holds three numbers for each range,
    which is 20 MB for a file of 100 TB. Blank lines outside quotes are no records. A quoted field
    may reach over any number of ranges; a single record must fit into memory.
    """
    # Only \n may end a line here: other line breaks belong to the text.
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("start"), "value")
    counts = lines.mapInArrow(_count, "start long, quotes long, if_outside long, if_inside long")
    ranges = counts.groupBy("start").agg(*[F.sum(c).alias(c) for c in counts.columns[1:]]).toPandas().sort_values("start")
    quotes = np.cumsum(ranges["quotes"].to_numpy(np.int64)) - ranges["quotes"].to_numpy(np.int64)
    held = np.where(quotes % 2 == 0, ranges["if_outside"], ranges["if_inside"]).astype(np.int64)
    before = [ranges["start"].to_numpy(np.int64), quotes, np.cumsum(held) - held]

    schema = "record_no long, start long, part long, record string"
    whole = lines.mapInArrow(_Cutter(*before, broken=False), schema).select("record_no", "record")
    parts = lines.mapInArrow(_Cutter(*before, broken=True), schema).groupBy("record_no")
    in_order = F.sort_array(F.collect_list(F.struct("start", "part", "record")))
    joined = parts.agg(F.array_join(F.transform(in_order, lambda p: p["record"]), "\n").alias("record"))
    return whole.unionByName(joined).withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One headed CSV file in the loader's dialect as typed rows, with their place ``record_no`` (from 1) in front.

    The header must name exactly the columns of ``schema``, in any order. A record that doesn't fit its
    types makes the read fail, rather than turn into NULLs.
    """
    header = spark.read.options(**DIALECT).csv(path).columns
    if sorted(header) != sorted(schema.names):
        raise ValueError(f"{path} has the columns {header}, not {schema.names}")
    types = text_schema(schema)
    fields = ", ".join(f"c{i} {types[name].dataType.simpleString()}" for i, name in enumerate(header))
    parsed = split_large_csv(spark, path).where("record_no > 0").select(
        "record_no", F.from_csv("record", fields, _PARSE_OPTIONS).alias("fields")
    )
    named = parsed.select(F.col("record_no").alias("__no"), *[F.col(f"fields.c{i}").alias(n) for i, n in enumerate(header)])
    return restore_types(named, schema).select(F.col("__no").alias("record_no"), *[col(n) for n in schema.names])
