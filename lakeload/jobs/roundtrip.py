"""CSV landing files and dated archives written and read back losslessly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.columns import col
from lakeload.jobs.common import SHIPMENT, source
from lakeload.plans.fold import batch_dates
from lakeload.session import run_folder
from lakeload.sinks.archive import archive, read_archive
from lakeload.sinks.csv_text import read_written_csv, write_csv


def csv_round_trip(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a headed CSV landing file and land it back with its schema."""
    folder = f"{run_folder(spark, label)}/landing"
    write_csv(df, folder, mode="errorifexists")
    return read_written_csv(spark, folder, df.schema)


def documents_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Documents through a CSV landing file: text with line breaks, quotes, spaces."""
    return csv_round_trip(spark, source(spark, folder, "documents"), "documents-csv")


def pages_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Raw web pages through a CSV landing file: quotes, markup and backslashes."""
    return csv_round_trip(spark, source(spark, folder, "pages"), "pages-csv")


def events_archive_round_trip(spark: SparkSession, folder: str, day: dt.date = dt.date(2024, 1, 2)) -> DataFrame:
    """Events archived as a bronze table would be on ``day``, and read back."""
    events = source(spark, folder, "events")
    root = run_folder(spark, "events-archive")
    archive(events, root, "events", day)
    return read_archive(spark, root, "events", events.schema).drop("batch_date")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every shipment batch archived in its dated folder, and all read back."""
    ships = SHIPMENT.batches(spark, folder)
    business = [c for c in ships.columns if c != "batch_date"]
    root = run_folder(spark, "shipment-archive")
    for day in batch_dates(ships):
        archive(ships.where(F.col("batch_date") == F.lit(day)).select(*[col(c) for c in business]), root, "shipment", day)
    schema = ships.select(*[col(c) for c in business]).schema
    return read_archive(spark, root, "shipment", schema)
