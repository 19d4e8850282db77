"""Rebuild a lost silver table from the dated CSV archive and the present bronze table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.columns import col
from lakeload.operators.history import insert_only_state, scd2_history, upsert_state
from lakeload.plans.spec import LoadSpec
from lakeload.sinks.archive import read_archive
from lakeload.sinks.tables import TableStore


def archived_batches(store: TableStore, spec: LoadSpec, archive_root: str, run_dates: Sequence[dt.date]) -> DataFrame:
    """Every batch that was ever landed, with its ``batch_date``.

    ``run_dates`` are the dates on which bronze was replaced. A run archives what it replaces, so the folder of a
    date holds the batch of the run before it, and bronze holds the last one.
    """
    runs = sorted(run_dates)
    bronze = store.read(store.bronze_table(spec.bronze_table))
    names = [col(c) for c in bronze.columns]
    batches = bronze.select(F.lit(runs[-1]).alias("batch_date"), *names)
    if len(runs) > 1:
        before = store.spark.createDataFrame(list(zip(runs[1:], runs[:-1], strict=True)), "__run date, __batch date")
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in bronze.schema])
        archived = read_archive(store.spark, archive_root, spec.bronze_table, schema)
        archived = archived.join(F.broadcast(before), F.col("batch_date") == F.col("__run"))
        batches = batches.unionByName(archived.select(F.col("__batch").alias("batch_date"), *names))
    return batches


def rebuild_silver(store: TableStore, spec: LoadSpec, archive_root: str, run_dates: Sequence[dt.date]) -> str:
    """Write the spec's silver table anew, as folding every landed batch at its own date gave it; returns its name.

    Reads the archive and bronze alone. All dates are rebuilt in one pass, not one by one.
    """
    batches = archived_batches(store, spec, archive_root, run_dates)
    business = list(spec.business or [c for c in batches.columns if c != "batch_date"])
    rebuilt = {"scd2": scd2_history, "upsert": upsert_state, "insert_only": insert_only_state}[spec.strategy]
    name = store.qualify_target(spec.silver_name)
    store.replace(name, rebuilt(batches, spec.keys, business))
    return name
