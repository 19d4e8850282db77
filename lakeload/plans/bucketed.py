"""Fold batches into silver tables stored in buckets by key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.audit import RunClock
from lakeload.operators.cleaning import clean_batch
from lakeload.operators.strategies import KEPT, MergeResult, scd2, upsert
from lakeload.plans.spec import LoadSpec
from lakeload.sinks.buckets import BucketedTable
from lakeload.sinks.tables import TableStore


def _merged(spec: LoadSpec, target: DataFrame | None, clean: DataFrame, clock: RunClock) -> MergeResult:
    strategy = {"scd2": scd2, "upsert": upsert}[spec.strategy]
    return strategy(target, clean, spec.keys, clock)


def changed_buckets(table: BucketedTable, spec: LoadSpec, clean: DataFrame, clock: RunClock) -> list[int]:
    """The buckets in which merging a clean batch inserts or changes a row. Only the batch is moved to find them."""
    changes = _merged(spec, table.read(), clean, clock).rows.where(F.col("__kind") != KEPT)
    return sorted(r[0] for r in changes.select(table.bucket()).distinct().collect())


def merge_into_buckets(table: BucketedTable, spec: LoadSpec, clean: DataFrame, clock: RunClock) -> list[int]:
    """Merge one clean batch, rewriting only the buckets that it changes; returns those.

    ``clean`` should come from a stored batch: it is read twice.
    """
    if not table.exists():
        table.replace(_merged(spec, None, clean, clock).table())
        return sorted(table.generations())
    touched = changed_buckets(table, spec, clean, clock)
    if touched:
        of_these = clean.where(table.bucket().isin(touched))
        table.replace(_merged(spec, table.read(touched), of_these, clock).table(), touched)
    return touched


def fold_into_buckets(
    store: TableStore, spec: LoadSpec, batches: Iterable[tuple[dt.date, DataFrame]], buckets: int
) -> tuple[BucketedTable, dict[dt.date, list[int]]]:
    """Fold (run date, batch) pairs in date order, by the rules of ``fold_batches``, into a table of ``buckets`` buckets.

    Works for SCD2 and upsert specs; insert-only tables never rewrite rows and need no buckets. Returns the table
    and the buckets each batch changed.
    """
    if spec.strategy == "insert_only":
        raise ValueError("insert-only tables are appended to, not merged")
    table = BucketedTable(store, store.qualify_target(spec.silver_name), spec.keys, buckets)
    changed = {}
    for day, batch in sorted(batches, key=lambda x: x[0]):
        clean = clean_batch(batch, spec.keys, list(spec.business or batch.columns))
        changed[day] = merge_into_buckets(table, spec, clean, RunClock.at_date(day))
    return table, changed
