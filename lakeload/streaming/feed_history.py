"""A feed's history kept current from CSV files that keep arriving: several a day, some twice, some too late.

A file is late if a file that landed before it has a later batch date. All other files of a date are its batch, however they
are spread over arrivals, so the date is taken again while more of them come. Late files are set aside. They can be brought
in later at their own dates: only the versions of the keys they name are rebuilt.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.audit import RunClock
from lakeload.functions.columns import all_present, col
from lakeload.operators.cleaning import clean_batch
from lakeload.operators.gates import backdated_files
from lakeload.operators.history import scd2_history
from lakeload.operators.typing import typed_columns
from lakeload.plans.fold import load_clean_batch
from lakeload.plans.spec import LoadSpec
from lakeload.sinks.tables import TableStore
from lakeload.sources.feed_text import parsed_records, record_maps
from lakeload.streaming.loaders import FoldedDate, fold_arrived, folded_dates, record_date, stage_arrivals, staged_rows

FILES = "file_id bigint, bronze_table string, file_name string, batch_date date, landed_at timestamp, content string"


@dataclass(frozen=True)
class FileFeed:
    """A feed of CSV files. ``fields`` are its business columns; other columns of a file are ignored, missing ones are NULL.

    ``landing`` receives Parquet files with the columns of FILES, one row per CSV file. ``checkpoint`` keeps the stream's progress.
    """

    store: TableStore
    spec: LoadSpec
    fields: T.StructType
    landing: str
    checkpoint: str

    @property
    def late_table(self) -> str:
        """The table of files set aside, with the reason."""
        return self.store.bronze_table(f"{self.spec.bronze_table}_late_files")

    def _schema(self) -> T.StructType:
        return self.store.spark.createDataFrame([], FILES).schema

    def _records(self, files: DataFrame) -> DataFrame:
        """batch_date and the typed business columns of every record; unreadable text is NULL."""
        parsed = parsed_records(files).join(files.select("file_id", "batch_date"), "file_id")
        return parsed.select("batch_date", *typed_columns(record_maps(parsed), self.fields.fields)[0])

    def load_arrived(self, files_per_batch: int = 100) -> str:
        """Take all files that have arrived and bring the history up to date; returns the silver table's name.

        Neither the number of calls nor that of files taken at a time changes the result, nor does a run that stopped midway.
        """
        staged = stage_arrivals(self.store.spark, self.landing, self._schema(), self.checkpoint, files_per_batch=files_per_batch)
        verdicts = backdated_files(staged).select("file_id", "accepted")
        late = staged.join(verdicts.where("not accepted"), "file_id").drop("accepted", "__epoch")
        self.store.replace(self.late_table, late.withColumn("reason", F.lit("a file of a later date landed before")))
        late_ids = self.store.read(self.late_table).select("file_id")
        accepted = staged.join(late_ids, "file_id", "left_anti")
        days = {r[0]: r[1] for r in accepted.groupBy("batch_date").agg(F.max("__epoch")).collect()}
        names = [col(f) for f in self.fields.fieldNames()]

        def rows_of(day: dt.date) -> DataFrame:
            return self._records(accepted.where(F.col("batch_date") == F.lit(day))).select(*names)

        return fold_arrived(self.store, self.spec, days, rows_of)

    def restate_late(self) -> str:
        """Bring the late files into the SCD2 history at their own dates, as if they had been on time.

        Only keys that a late file names get new versions; the rows of all others are copied as they are. The open date is then folded
        again on top, so loading can go on. Doing this twice changes nothing.
        """
        store, spec, business = self.store, self.spec, self.fields.fieldNames()
        name = store.qualify_target(spec.silver_name)
        known = folded_dates(store, name)
        late = store.read(self.late_table)
        if not known or late.isEmpty():
            return name
        records = store.bronze_table(f"{spec.bronze_table}_records")
        store.replace(records, self._records(staged_rows(store.spark, self.checkpoint, self._schema())))
        every, latest = store.read(records), max(known)
        touched = self._records(late).where(all_present(spec.keys)).select(*[col(k) for k in spec.keys]).distinct()
        closed = every.where(F.col("batch_date") < F.lit(latest)).join(touched, list(spec.keys), "left_semi")
        corrected = scd2_history(closed, spec.keys, business)
        if known[latest].before:
            held = store.spark.read.schema(store.read(name).schema).parquet(known[latest].before)
            corrected = held.join(touched, list(spec.keys), "left_anti").select(*held.columns).unionByName(corrected)
        state = f"{name}_restated"
        store.replace(state, corrected)

        epoch = max(known[latest].epoch, 0)
        begun = FoldedDate(epoch, store.location(state))
        record_date(store, name, latest, begun)
        batch = clean_batch(every.where(F.col("batch_date") == F.lit(latest)), spec.keys, business)
        counts = load_clean_batch(store, spec, batch, RunClock.at_date(latest), again=True, before=store.read(state))
        record_date(store, name, latest, begun, counts)
        return name
