"""Load daily feeds from a manifest and the CSV files that its read paths name."""

from __future__ import annotations

import dataclasses
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.jobs.feeds import check_records
from lakeload.operators.typing import typed_columns
from lakeload.plans.daily import FeedInput, run_daily
from lakeload.plans.manifest import accepted_specs, check_manifest, manifest_frame
from lakeload.plans.spec import LoadSpec
from lakeload.sinks.tables import TableStore
from lakeload.sources.feed_text import parse_records, record_maps, split_records

_COUNTS = ("rows_in", "rows_quarantined", "repeats_dropped", "rows_inserted", "rows_updated", "silver_rows")


def files_at(spark: SparkSession, path: str, feed: str, date_pattern: str = r"_(\d{8})[_.]") -> DataFrame:
    """The CSV files of a folder, file or glob: file_id (the path), bronze_table, batch_date (from the name), content."""
    name = F.col("_metadata.file_name")
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.lit(feed).alias("bronze_table"),
        F.to_date(F.regexp_extract(name, date_pattern, 1), "yyyyMMdd").alias("batch_date"),
        F.col("value").alias("content"),
    )


def load_from_manifest(
    spark: SparkSession, store: TableStore, manifest: str, root: str, schemas: dict[str, T.StructType]
) -> DataFrame:
    """Check, land, archive and fold the files of every accepted CSV entry; one row per feed and batch date.

    Read paths are relative to ``root``; ``schemas`` gives each feed's business columns. The files of a feed and date
    form one batch. Every file is read once, and its records are kept in the bronze table ``<feed>_records``. A file whose
    columns differ is refused and listed, with what differs, in ``refused_files``. The records of the others are landed once,
    typed, in ``<feed>_landed``; unreadable values are NULL. Rows without a key or in conflict are set aside, and a batch that silver holds already is skipped.
    """
    specs = [s for s in accepted_specs(check_manifest(manifest_frame(spark, [manifest]))) if s.file_type == "csv"]

    def land(spec: LoadSpec) -> FeedInput:
        feed, fields = spec.bronze_table, schemas[spec.bronze_table].fields
        names = [f.name for f in fields]
        split, verdicts, landed = (store.bronze_table(f"{feed}_{what}") for what in ("records", "files", "landed"))
        files = files_at(spark, f"{root.rstrip('/')}/{spec.read_path}", feed)
        store.replace(split, split_records(files, keep=["bronze_table", "batch_date"]))
        records = store.read(split)
        dates = records.where("record_index = 0").select("file_id", "batch_date")
        store.replace(verdicts, check_records(records, {feed: names}).join(dates, "file_id"))
        accepted = store.read(verdicts).where("passed").select("file_id", "batch_date")
        parsed = parse_records(records.join(accepted, "file_id", "left_semi")).join(accepted, "file_id")
        store.replace(landed, parsed.select("batch_date", *typed_columns(record_maps(parsed), fields)[0]))
        return FeedInput(dataclasses.replace(spec, business=tuple(names)), store.read(landed))

    with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
        feeds = list(pool.map(land, specs))
    totals = []
    for spec in specs:
        checked = store.read(store.bronze_table(f"{spec.bronze_table}_files"))
        store.append(store.bronze_table("refused_files"), checked.where(~F.col("passed")).drop("passed"))
        refused = F.count(F.when(~F.col("passed"), 1))
        counts = checked.groupBy("batch_date").agg(F.count("*").alias("n"), refused.alias("refused"))
        totals += counts.select(F.lit(spec.bronze_table), "*").collect()
    days = sorted({t[1] for t in totals if t[1] is not None})
    reports = run_daily(spark, store, feeds, f"{store.root}/archive", mode="quarantine", days=days)
    done = {(r.bronze_table, r.batch_date): [getattr(r, c) for c in _COUNTS] for r in reports}
    rows = [(feed, day, n, refused, *done[feed, day]) for feed, day, n, refused in totals if day is not None]
    counts = ", ".join(f"{c} bigint" for c in ("files_in", "files_refused", *_COUNTS))
    return spark.createDataFrame(rows, f"bronze_table string, batch_date date, {counts}")
