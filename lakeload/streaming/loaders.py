"""Streaming versions of the loader, built on ``foreachBatch``.

* ``stream_feed_files``: CSV feed files (one per row of a file-table stream) are
  parsed per micro-batch and written to a folder named by the micro-batch id. A
  replayed micro-batch rewrites its own folder, and the file source records
  which inputs were taken in the checkpoint, so every file lands exactly once.
* ``stream_fold``: every micro-batch's rows are first kept in a staging folder, again one
  folder per micro-batch. Once all arrived files are taken, the staged dates are folded into
  silver in order, each with all of its files. The latest date stays open: if more of it arrives, it is
  folded anew, with all of its rows, into the table as it was before that date. Rows that arrive for an earlier date
  stay in staging, and ``late_rows`` lists them.

``fold_arrived`` keeps what it needs for this in the table ``_progress``: by date, the last micro-batch taken and the folder that held
silver before. Keep old silver folders until their date is closed.

Run times always come from the batch date, never from the clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.audit import RunClock
from lakeload.functions.columns import col
from lakeload.operators.cleaning import clean_batch
from lakeload.plans.fold import LoadCounts, load_clean_batch
from lakeload.plans.spec import LoadSpec
from lakeload.sinks.tables import TableStore
from lakeload.sources.feed_text import long_records, parsed_records

PROGRESS_SCHEMA = (
    "table_name string, batch_date date, epoch bigint, rows_inserted bigint, rows_updated bigint, before string, finished boolean, step bigint"
)


def stream_feed_files(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    out_folder: str,
    checkpoint: str,
    *,
    files_per_batch: int = 1,
) -> DataFrame:
    """Land every feed file that has arrived under ``landing`` (run until caught up).

    ``schema`` is the schema of the landed file table (file_id, bronze_table,
    content, ...). Returns the landed records read from ``out_folder``.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def land(batch: DataFrame, epoch: int) -> None:
        meta = batch.select("file_id", "bronze_table")
        long = long_records(parsed_records(batch)).join(meta, "file_id")
        long.select("file_id", "bronze_table", "record_no", "column_name", "value").write.mode("overwrite").parquet(
            f"{out_folder}/epoch={epoch}"
        )

    q = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(out_folder).drop("epoch")


def stage_arrivals(
    spark: SparkSession, landing: str, schema: T.StructType, checkpoint: str, date_col: str = "batch_date", files_per_batch: int = 100
) -> DataFrame:
    """Take all files that have arrived under ``landing`` and return every row ever staged, with its micro-batch as ``__epoch``.

    Staged rows are partitioned by date, so folding one date reads that date alone.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def stage(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").partitionBy(date_col).parquet(f"{checkpoint}-staged/__epoch={epoch}")

    q = stream.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return staged_rows(spark, checkpoint, schema)


def staged_rows(spark: SparkSession, checkpoint: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("__epoch", T.LongType())])).parquet(f"{checkpoint}-staged")


@dataclass(frozen=True)
class FoldedDate:
    """How far a date was folded: the last micro-batch it had (-1 if the fold did not finish) and silver's folder before it."""

    epoch: int
    before: str


def folded_dates(store: TableStore, table: str) -> dict[dt.date, FoldedDate]:
    """The dates folded into ``table``, from ``_progress``."""
    name = store.silver_table("_progress")
    if not store.exists(name):
        return {}
    last = F.max_by(F.struct("epoch", "before", "finished"), "step").alias("r")
    rows = store.read(name).where(F.col("table_name") == table).groupBy("batch_date").agg(last).select("batch_date", "r.*").collect()
    return {r["batch_date"]: FoldedDate(r["epoch"] if r["finished"] else -1, r["before"]) for r in rows}


def record_date(store: TableStore, table: str, day: dt.date, date: FoldedDate, counts: LoadCounts | None = None) -> None:
    """Write to ``_progress`` that folding ``day`` begins, or with ``counts`` that it is done."""
    name = store.silver_table("_progress")
    step = store.read(name).count() if store.exists(name) else 0
    inserted, updated = (counts.rows_inserted, counts.rows_updated) if counts else (None, None)
    row = (table, day, date.epoch, inserted, updated, date.before, counts is not None, step)
    store.append(name, store.spark.createDataFrame([row], PROGRESS_SCHEMA))


def fold_arrived(store: TableStore, spec: LoadSpec, arrived: dict[dt.date, int], rows_of: Callable[[dt.date], DataFrame]) -> str:
    """Fold dates that have new rows, in order; returns the silver table's name.

    ``arrived`` gives each date's last micro-batch, and ``rows_of`` all rows of a date. The latest date folded is open and
    taken again if it has more rows, or if its fold did not finish. Earlier dates are closed.
    """
    name = store.qualify_target(spec.silver_name)
    known = folded_dates(store, name)
    for day, epoch in sorted(arrived.items()):
        latest = max(known, default=day)
        if day < latest or (day in known and known[day].epoch >= epoch):
            continue
        again = day in known
        begun = FoldedDate(epoch, known[day].before if again else store.location(name) if store.exists(name) else "")
        record_date(store, name, day, begun)
        clock, before = RunClock.at_date(day), None
        if again and spec.strategy == "insert_only" and store.exists(name):
            before = store.read(name).where(F.col("Start_Date") < clock.ts())
        elif again and begun.before and spec.strategy != "insert_only":
            before = store.spark.read.schema(store.read(name).schema).parquet(begun.before)
        rows = rows_of(day)
        clean = clean_batch(rows, spec.keys, list(spec.business or rows.columns))
        record_date(store, name, day, begun, load_clean_batch(store, spec, clean, clock, again=again, before=before))
        known[day] = begun
    return name


def stream_fold(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    store: TableStore,
    spec: LoadSpec,
    checkpoint: str,
    *,
    files_per_batch: int = 100,
    date_col: str = "batch_date",
) -> str:
    """Fold every batch file that has arrived under ``landing`` into silver; returns the silver table's name.

    A date's rows may come in any number of files, over any number of calls, until a call ends with rows of a
    later date. What comes for it after that is set aside: see ``late_rows``.
    """
    business = list(spec.business or [c for c in schema.fieldNames() if c != date_col])
    staged = stage_arrivals(spark, landing, schema, checkpoint, date_col, files_per_batch)
    days = staged.groupBy(col(date_col)).agg(F.max("__epoch")).where(col(date_col).isNotNull()).collect()
    return fold_arrived(
        store, spec, {r[0]: r[1] for r in days}, lambda day: staged.where(col(date_col) == F.lit(day)).select(*[col(c) for c in business])
    )


def late_rows(
    spark: SparkSession, schema: T.StructType, store: TableStore, spec: LoadSpec, checkpoint: str, *, date_col: str = "batch_date"
) -> DataFrame:
    """Rows set aside by ``stream_fold``, with the ``reason``: they came after their date, or a later one, was folded."""
    done = {day: date.epoch for day, date in folded_dates(store, store.qualify_target(spec.silver_name)).items()}
    last = max(done, default=None)
    folded = spark.createDataFrame(list(done.items()), "__day date, __last long")
    staged = staged_rows(spark, checkpoint, schema).join(folded, col(date_col) == F.col("__day"), "left")
    reason = (
        F.when(col(date_col).isNull(), "no batch date")
        .when(F.col("__epoch") > F.col("__last"), "date already loaded")
        .when(F.col("__last").isNull() & (col(date_col) < F.lit(last)), "later date already loaded")
    )
    return staged.withColumn("reason", reason).where("reason is not null").select(*[col(c) for c in schema.fieldNames()], "reason")


def progress(store: TableStore) -> DataFrame:
    """Applied batch dates with their micro-batch and counts."""
    return store.read(store.silver_table("_progress"))
