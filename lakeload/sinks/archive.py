"""Dated CSV archives of bronze tables.

Before a bronze table is replaced, its rows are appended as headed CSV to
``<root>/RAW/<table>/<yyyy>/<Month name>/<yyyy-MM-dd>/`` for the run date. The
root is a parameter; appending to an existing folder keeps its earlier files.
Files are compressed with gzip, which CSV readers undo; quoted line breaks keep readers from splitting them anyway.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.dates import MONTH_NAMES
from lakeload.sinks.csv_text import restore_types, text_schema, write_csv
from lakeload.sources.csv_files import read_csv


def archive_folder(table: str, day: dt.date) -> str:
    """The archive folder of ``table`` for run date ``day``, relative to the root."""
    return f"RAW/{table}/{day.year:04d}/{MONTH_NAMES[day.month - 1]}/{day.isoformat()}/"


def archive(df: DataFrame, root: str, table: str, day: dt.date) -> str:
    """Append ``df`` to the table's archive folder for ``day``; returns the folder."""
    folder = f"{root.rstrip('/')}/{archive_folder(table, day)}"
    write_csv(df, folder, mode="append", compression="gzip")
    return folder


def read_archive(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """Every archived row of ``table`` with ``batch_date`` taken from its folder."""
    raw = read_csv(spark, f"{root.rstrip('/')}/RAW/{table}/*/*/*/", text_schema(schema))
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", 1)
    dated = raw.select(F.to_date(day).alias("batch_date"), *[F.col(f"`{c}`") for c in schema.fieldNames()])
    return restore_types(dated, schema).select("batch_date", *[F.col(f"`{c}`") for c in schema.fieldNames()])
