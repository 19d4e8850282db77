"""Classify every key of every batch against the table as it stood before it.

The target before batch d holds, per key, its latest clean row before d (SCD2
current rows, upsert rows) or its first clean row (insert-only). Both come from a
window over the key's clean rows in date order, so the whole sequence of batches
is classified in one pass instead of one join per batch.

``absent`` outcomes need a row per key and later date it is missing from; they
are generated per key from the (small) list of batch dates, never by a join of
all keys with all dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.columns import col
from lakeload.functions.compare import differs_exact
from lakeload.operators.history import clean_all_batches


def _payload_of(ref: str, payload: Sequence[str]) -> list[Column]:
    return [F.col(ref).getField(c) for c in payload]


def keyed_changes(
    batches: DataFrame,
    keys: Sequence[str],
    business: Sequence[str],
    *,
    compare_with: str = "latest",
    date_col: str = "batch_date",
) -> DataFrame:
    """Clean rows with ``__ref`` (the target row before their date, NULL if none),
    ``__first_date`` (the key's first clean date) and ``outcome`` ('new',
    'changed' or 'equal')."""
    payload = [c for c in business if c not in keys]
    clean = clean_all_batches(batches, keys, business, date_col)
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(date_col))
    row = F.struct(*[col(c) for c in payload]) if payload else F.struct(F.lit(True).alias("__k"))
    if compare_with == "latest":
        ref = F.lag(row).over(w)
    elif compare_with == "first":
        ref = F.when(F.row_number().over(w) > 1, F.first(row).over(w))
    else:
        raise ValueError(f"compare_with must be 'latest' or 'first', not {compare_with!r}")
    framed = (
        clean.withColumn("__row", row)
        .withColumn("__ref", ref)
        .withColumn("__first_date", F.first(col(date_col)).over(w))
    )
    diff = differs_exact(_payload_of("__ref", payload), _payload_of("__row", payload))
    outcome = (
        F.when(F.col("__ref").isNull(), F.lit("new")).when(diff, F.lit("changed")).otherwise(F.lit("equal"))
    )
    return framed.withColumn("outcome", outcome)


def changed_column_names(payload: Sequence[str]) -> Column:
    """Payload columns whose values differ between ``__ref`` and ``__row``, in order."""
    names = [
        F.when(~F.col("__ref").getField(c).eqNullSafe(F.col("__row").getField(c)), F.lit(c)) for c in payload
    ]
    if not names:
        return F.array().cast(T.ArrayType(T.StringType()))
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def absent_keys(
    changes: DataFrame, keys: Sequence[str], dates: Sequence[dt.date], date_col: str = "batch_date"
) -> DataFrame:
    """(date, key) for every key held by the target before a date it is missing from."""
    k = [col(c) for c in keys]
    seen = changes.groupBy(*k).agg(
        F.min(col(date_col)).alias("__first"), F.collect_set(col(date_col)).alias("__present")
    )
    all_dates = F.array(*[F.lit(d) for d in sorted(dates)])
    missing = F.filter(
        all_dates, lambda d: (d > F.col("__first")) & ~F.array_contains(F.col("__present"), d)
    )
    return seen.select(F.explode(missing).alias(date_col), *k)


def classify_batches(
    batches: DataFrame,
    keys: Sequence[str],
    business: Sequence[str],
    dates: Sequence[dt.date],
    *,
    compare_with: str = "latest",
    date_col: str = "batch_date",
) -> DataFrame:
    """One row per (date, key) in the clean batch or held before it, with outcome."""
    changes = keyed_changes(batches, keys, business, compare_with=compare_with, date_col=date_col)
    present = changes.select(col(date_col), *[col(k) for k in keys], "outcome")
    absent = absent_keys(changes, keys, dates, date_col).withColumn("outcome", F.lit("absent"))
    return present.unionByName(absent)


def churn_counts(
    batches: DataFrame,
    keys: Sequence[str],
    business: Sequence[str],
    dates: Sequence[dt.date],
    *,
    compare_with: str = "latest",
    date_col: str = "batch_date",
) -> DataFrame:
    """Per date: new, changed, equal and absent key counts.

    Absent keys are counted without listing them: keys first seen before d, minus
    those present (changed or equal) in d.
    """
    changes = keyed_changes(batches, keys, business, compare_with=compare_with, date_col=date_col)
    per_day = changes.groupBy(col(date_col)).agg(
        F.count(F.when(F.col("outcome") == "new", 1)).alias("new_keys"),
        F.count(F.when(F.col("outcome") == "changed", 1)).alias("changed_keys"),
        F.count(F.when(F.col("outcome") == "equal", 1)).alias("equal_keys"),
    )
    spark = batches.sparkSession
    day_frame = spark.createDataFrame([(d,) for d in sorted(dates)], f"{date_col} date")
    w = Window.orderBy(col(date_col)).rowsBetween(Window.unboundedPreceding, -1)
    counted = day_frame.join(per_day, date_col, "left").fillna(0, ["new_keys", "changed_keys", "equal_keys"])
    known_before = F.coalesce(F.sum("new_keys").over(w), F.lit(0))
    return counted.select(
        col(date_col),
        F.col("new_keys").cast("bigint"),
        F.col("changed_keys").cast("bigint"),
        F.col("equal_keys").cast("bigint"),
        (known_before - F.col("changed_keys") - F.col("equal_keys")).cast("bigint").alias("absent_keys"),
    )
