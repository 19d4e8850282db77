"""History views and one-pass rebuilds of folded tables.

Folding batches one date at a time is how the loader writes silver, but the
resulting tables are also a pure function of the cleaned batches, and can be
computed in one window pass per key:

* SCD2: a key's versions are its clean rows, in date order, that differ from the
  key's previous clean row; each version ends where the next one starts.
* Upsert: a key's row is its latest clean row, created at its first date and
  updated at its latest change.
* Insert-only: a key's row is its first clean row.

A key has at most one clean row per batch, so these windows hold at most one row
per batch date and never gather an unbounded group.

The rest of the module reads stored histories: legacy-format conversion, point in
time views, integrity checks and run compaction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.columns import col
from lakeload.functions.compare import differs_exact
from lakeload.operators.cleaning import clean_batch


def _run_id(day: Column) -> Column:
    return F.date_format(day, "yyyyMMdd").cast(T.IntegerType())


def _ts_of(day: Column) -> Column:
    """00:00:00 UTC of a date, independent of the session time zone."""
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def clean_all_batches(
    batches: DataFrame, keys: Sequence[str], business: Sequence[str], date_col: str = "batch_date"
) -> DataFrame:
    """Clean every batch at once: cleaning per batch is cleaning per (date, key)."""
    return clean_batch(batches, [date_col, *keys], [date_col, *business])


def with_previous(
    clean: DataFrame, keys: Sequence[str], payload: Sequence[str], date_col: str = "batch_date"
) -> DataFrame:
    """Add ``__prev`` (the key's previous clean payload, NULL for its first row),
    ``__first`` (its first clean payload) and ``__first_date``."""
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(date_col))
    packed = F.struct(*[col(c) for c in payload]) if payload else F.struct(F.lit(True).alias("__k"))
    return (
        clean.withColumn("__row", packed)
        .withColumn("__prev", F.lag("__row").over(w))
        .withColumn("__first", F.first("__row").over(w))
        .withColumn("__first_date", F.first(col(date_col)).over(w))
    )


def _prev_differs(payload: Sequence[str], ref: str = "__prev") -> Column:
    return differs_exact(
        [F.col(ref).getField(c) for c in payload], [F.col("__row").getField(c) for c in payload]
    )


def scd2_history(
    batches: DataFrame,
    keys: Sequence[str],
    business: Sequence[str],
    date_col: str = "batch_date",
) -> DataFrame:
    """The SCD2 table that folding ``batches`` date by date produces."""
    payload = [c for c in business if c not in keys]
    clean = with_previous(clean_all_batches(batches, keys, business, date_col), keys, payload, date_col)
    versions = clean.where(F.col("__prev").isNull() | _prev_differs(payload))
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(date_col))
    end = F.lead(col(date_col)).over(w)
    return versions.select(
        *[col(c) for c in business],
        col(date_col).alias("Start_Date"),
        end.alias("End_Date"),
        F.when(end.isNull(), 1).otherwise(0).cast(T.IntegerType()).alias("IsCurrent"),
        _run_id(F.coalesce(end, col(date_col))).alias("JobrunID"),
    )


def upsert_state(
    batches: DataFrame,
    keys: Sequence[str],
    business: Sequence[str],
    date_col: str = "batch_date",
) -> DataFrame:
    """The Type 1 table that upserting ``batches`` date by date produces."""
    payload = [c for c in business if c not in keys]
    clean = with_previous(clean_all_batches(batches, keys, business, date_col), keys, payload, date_col)
    changes = clean.where(F.col("__prev").isNull() | _prev_differs(payload))
    latest = changes.groupBy(*[col(k) for k in keys]).agg(
        F.max_by(F.struct(*[col(c) for c in payload], col(date_col).alias("__d")), col(date_col)).alias("__last"),
        F.min(col(date_col)).alias("__created"),
    )
    return latest.select(
        *[col(c) if c in keys else F.col("__last").getField(c).alias(c) for c in business],
        _ts_of(F.col("__created")).alias("Created_Date"),
        _ts_of(F.col("__last.__d")).alias("Updated_Date"),
        _run_id(F.col("__created")).alias("JobrunID"),
    )


def insert_only_state(
    batches: DataFrame,
    keys: Sequence[str],
    business: Sequence[str],
    date_col: str = "batch_date",
) -> DataFrame:
    """The insert-only table that appending ``batches`` date by date produces."""
    payload = [c for c in business if c not in keys]
    clean = clean_all_batches(batches, keys, business, date_col)
    first = clean.groupBy(*[col(k) for k in keys]).agg(
        F.min_by(F.struct(*[col(c) for c in payload], col(date_col).alias("__d")), col(date_col)).alias("__f")
    )
    return first.select(
        *[col(c) if c in keys else F.col("__f").getField(c).alias(c) for c in business],
        _ts_of(F.col("__f.__d")).alias("Start_Date"),
        _run_id(F.col("__f.__d")).alias("JobrunID"),
    )


# -- legacy format --------------------------------------------------------------
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def normalize_legacy(legacy: DataFrame) -> DataFrame:
    """Old-format history (End_Date text, 'null' while open) with a real date.

    A valid yyyy-MM-dd becomes that date; 'null' and anything unreadable become
    NULL, the latter flagged in ``end_date_unreadable``. No row is dropped.
    """
    text = F.col("End_Date")
    parsed = F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    cols = [parsed.alias("End_Date") if c == "End_Date" else col(c) for c in legacy.columns]
    unreadable = (text != F.lit("null")) & parsed.isNull()
    return legacy.select(*cols, F.coalesce(unreadable, F.lit(False)).alias("end_date_unreadable"))


def export_legacy(history: DataFrame) -> DataFrame:
    """History with End_Date as text: 'null' while open, else yyyy-MM-dd."""
    end = F.coalesce(F.date_format(F.col("End_Date"), "yyyy-MM-dd"), F.lit("null"))
    return history.select(*[end.alias("End_Date") if c == "End_Date" else col(c) for c in history.columns])


# -- views of a stored history --------------------------------------------------
def in_force(day: Column | dt.date) -> Column:
    """Rows in force at the end of ``day``: opened on or before it, not yet closed."""
    d = day if isinstance(day, Column) else F.lit(day)
    return (F.col("Start_Date") <= d) & (F.col("End_Date").isNull() | (F.col("End_Date") > d))


def as_of(history: DataFrame, day: dt.date, business: Sequence[str]) -> DataFrame:
    return history.where(in_force(day)).select(*[col(c) for c in business], F.col("Start_Date"))


def current_rows(history: DataFrame) -> DataFrame:
    return history.where(F.col("IsCurrent") == 1)


def integrity_report(normalized: DataFrame, keys: Sequence[str] = ("member_id",)) -> DataFrame:
    """Per key, counts of SCD2 rule breaks in a normalized history.

    Overlapping version pairs are counted with a sweep over start and end events
    (ends before starts on the same day, as ranges are half-open), so no pairs are
    ever formed.
    """
    k = [col(c) for c in keys]
    start, end = F.col("Start_Date"), F.col("End_Date")
    basic = normalized.groupBy(*k).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("IsCurrent") == 1, 1)).alias("current_rows"),
        F.count(F.when(end == start, 1)).alias("zero_length"),
        F.count(F.when(F.col("end_date_unreadable"), 1)).alias("unreadable_end"),
        F.count(
            F.when(
                ((F.col("IsCurrent") == 1) & end.isNotNull()) | ((F.col("IsCurrent") == 0) & end.isNull()), 1
            )
        ).alias("flag_mismatch"),
    )
    ranges = normalized.where(end.isNull() | (end > start)).select(*k, start, end)
    events = ranges.select(
        *k,
        F.explode(
            F.array(
                F.struct(start.alias("day"), F.lit(1).alias("order"), F.lit(1).alias("delta")),
                F.struct(
                    F.coalesce(end, F.lit(dt.date(9999, 12, 31))).alias("day"),
                    F.lit(0).alias("order"),
                    F.lit(-1).alias("delta"),
                ),
            )
        ).alias("e"),
    ).select(*k, "e.*")
    w = Window.partitionBy(*k).orderBy("day", "order").rowsBetween(Window.unboundedPreceding, 0)
    active = events.withColumn("__active", F.sum("delta").over(w))
    pairs = active.where(F.col("order") == 1).groupBy(*k).agg(
        F.sum(F.col("__active") - 1).cast("bigint").alias("overlapping_pairs")
    )
    starts = normalized.select(*k, start.alias("__s")).distinct()
    ended = normalized.where(end.isNotNull())
    gap_rows = ended.join(
        starts, on=[ended[c] == starts[c] for c in keys] + [ended["End_Date"] == starts["__s"]], how="left_anti"
    )
    gaps = gap_rows.groupBy(*k).agg(F.count(F.lit(1)).alias("gaps"))
    report = (
        basic.join(pairs, list(keys), "left")
        .join(gaps, list(keys), "left")
        .select(
            *k,
            F.col("versions").cast("bigint"),
            F.col("current_rows").cast("bigint"),
            F.col("zero_length").cast("bigint"),
            F.coalesce("overlapping_pairs", F.lit(0)).cast("bigint").alias("overlapping_pairs"),
            F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
            F.col("unreadable_end").cast("bigint"),
            F.col("flag_mismatch").cast("bigint"),
        )
    )
    bad = (F.col("current_rows") != 1) | (
        (F.col("zero_length") + F.col("overlapping_pairs") + F.col("gaps") + F.col("unreadable_end") + F.col("flag_mismatch")) > 0
    )
    return report.where(bad)


def collapse_runs(history: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ("updated_at",)) -> DataFrame:
    """Merge consecutive versions of a key that differ only in ``ignore`` columns.

    Each run keeps the business values, IsCurrent and JobrunID of its last
    version, the Start_Date of its first and the End_Date of its last.
    """
    audit = ("Start_Date", "End_Date", "IsCurrent", "JobrunID")
    business = [c for c in history.columns if c not in audit]
    compared = [c for c in business if c not in keys and c not in ignore]
    k = [col(c) for c in keys]
    w = Window.partitionBy(*k).orderBy("Start_Date")
    packed = F.struct(*[col(c) for c in compared]) if compared else F.lit(True)
    prev = F.lag(packed).over(w)
    marked = history.withColumn(
        "__new_run",
        F.when(prev.isNull(), 1).when(~prev.eqNullSafe(packed), 1).otherwise(0),
    ).withColumn("__run", F.sum("__new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max_by(F.struct(*[col(c) for c in history.columns]), F.col("Start_Date"))
    runs = marked.groupBy(*k, "__run").agg(last.alias("__last"), F.min("Start_Date").alias("__start"))
    return runs.select(
        *[F.col("__start").alias(c) if c == "Start_Date" else F.col("__last").getField(c).alias(c) for c in history.columns]
    )


def change_counts(history: DataFrame, dates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Versions opened and closed, new keys and rows in force, per date of ``dates``.

    Rows in force at the end of d are the versions opened on or before d minus
    those closed on or before d, so a running sum over the dates gives them.
    """
    k = [col(c) for c in keys]
    opened = history.groupBy(F.col("Start_Date").alias("batch_date")).agg(F.count(F.lit(1)).alias("versions_opened"))
    closed = history.where(F.col("End_Date").isNotNull()).groupBy(F.col("End_Date").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("versions_closed")
    )
    first = history.groupBy(*k).agg(F.min("Start_Date").alias("batch_date"))
    new = first.groupBy("batch_date").agg(F.count(F.lit(1)).alias("new_members"))
    per_day = (
        dates.select("batch_date").distinct()
        .join(opened, "batch_date", "left")
        .join(closed, "batch_date", "left")
        .join(new, "batch_date", "left")
        .fillna(0, ["versions_opened", "versions_closed", "new_members"])
    )
    w = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "batch_date",
        F.col("versions_opened").cast("bigint"),
        F.col("versions_closed").cast("bigint"),
        F.col("new_members").cast("bigint"),
        (F.sum("versions_opened").over(w) - F.sum("versions_closed").over(w)).cast("bigint").alias("current_rows"),
    )


def transitions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Closed versions paired with the version of the same key starting on their end."""
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy("Start_Date")
    business = [c for c in history.columns if c not in ("Start_Date", "End_Date", "IsCurrent", "JobrunID")]
    nxt = F.lead(F.struct(*[col(c) for c in business], F.col("Start_Date"))).over(w)
    paired = history.withColumn("__next", nxt)
    return paired.where(F.col("End_Date").isNotNull() & (F.col("__next.Start_Date") == F.col("End_Date")))


def attribute_changes(history: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per payload column, the number of version transitions that changed it."""
    pairs = transitions(history, keys)
    flags = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), (~col(c).eqNullSafe(F.col("__next").getField(c))).alias("d"))
            for c in payload
        ]
    )
    counted = pairs.select(F.inline(flags)).groupBy("column_name").agg(F.count(F.when(F.col("d"), 1)).alias("changes"))
    names = history.sparkSession.createDataFrame([(c, i) for i, c in enumerate(payload)], "column_name string, pos int")
    return (
        names.join(counted, "column_name", "left")
        .select("column_name", F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"), "pos")
        .orderBy("pos")
        .drop("pos")
    )
