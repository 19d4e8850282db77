"""Data-quality gates. Each returns a report DataFrame; ``enforce`` raises on it.

* ``key_report``: key columns present, no NULL key, no key on two rows. All three
  counts come from one pass: rows are first counted per key tuple (combined
  map-side, so a hot key costs one row per partition), then summed.
* ``replay_report``: how many batch rows the silver table already holds exactly.
* ``schema_report``: every batch column exists in the table with the same type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.columns import any_null, check_columns, col
from lakeload.functions.compare import equal_exact
from lakeload.functions.fingerprint import row_fingerprint

_NESTED = (T.ArrayType, T.MapType, T.StructType, T.VariantType)


class GateFailed(ValueError):
    """A batch failed a data-quality gate; nothing was written for it."""


def key_report(batch: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows, NULL-key rows and excess rows per group ``by`` (one row if empty).

    ``excess_rows`` is rows minus distinct key tuples, NULL counting as a value,
    so identical rows count as excess.
    """
    check_columns(batch, keys)
    check_columns(batch, by, "grouping")
    per_key = batch.groupBy(*[col(c) for c in by], *[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("__n"), any_null(keys).alias("__null")
    )
    rep = per_key.groupBy(*[col(c) for c in by]).agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.sum(F.col("__n") - 1).cast("bigint").alias("excess_rows"),
    )
    if not by:
        # A global aggregate over an empty batch yields NULL sums; report zeros.
        rep = rep.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in rep.columns])
    return rep.withColumn("passed", (F.col("null_key_rows") == 0) & (F.col("excess_rows") == 0))


def replay_report(
    batch: DataFrame,
    silver: DataFrame,
    keys: Sequence[str],
    business: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Batch rows already held exactly by ``silver`` (one row per key there).

    ``silver`` holds the rows a batch row may repeat: for SCD2 the current rows
    only. Rows compare on ``business`` columns, NULL equal to NULL; repeats in the
    batch count each time. ``passed`` is false when every row is already loaded,
    which includes an empty batch.

    Two rows of one key are compared by a 64-bit fingerprint of their other values, which differing rows share once in
    2^64 times. Nested values, and those whose types differ between batch and table, are compared themselves.
    """
    check_columns(batch, keys)
    payload = [c for c in business if c not in keys]
    atomic = [
        c for c in payload
        if batch.schema[c].dataType == silver.schema[c].dataType and not isinstance(batch.schema[c].dataType, _NESTED)
    ]
    whole = [c for c in payload if c not in atomic]

    def compared(side: str) -> list[Column]:
        values = [*(col(c) for c in keys), row_fingerprint(atomic) if atomic else F.lit(0), *(col(c) for c in whole)]
        return [v.alias(f"__{side}{i}") for i, v in enumerate(values)]

    # Silver grows with every batch, so only its keys and 8 bytes for the other values of a row are shuffled.
    b = batch.select(*[col(c).alias(f"__by{i}") for i, c in enumerate(by)], *compared("b"))
    s = silver.select(*compared("s"), F.lit(True).alias("__held"))
    pairs = [(F.col(f"__b{i}"), F.col(f"__s{i}")) for i in range(len(s.columns) - 1)]
    joined = b.join(s, on=[x == y for x, y in pairs[: len(keys)]], how="left")
    rest = pairs[len(keys) :]
    same = F.col("__held") & equal_exact([x for x, _ in rest], [y for _, y in rest])
    rep = joined.groupBy(*[F.col(f"__by{i}").alias(c) for i, c in enumerate(by)]).agg(
        F.count(F.lit(1)).alias("rows_in"), F.count(F.when(same, 1)).alias("already_loaded_rows")
    )
    return rep.withColumn("passed", F.col("rows_in") > F.col("already_loaded_rows"))


def schema_report(batch: DataFrame, table_schema: T.StructType) -> DataFrame:
    """One row per batch column: its type, the table's type and whether they match.

    Extra table columns, column order and nullability are ignored.
    """
    have = {f.name: f.dataType.simpleString() for f in table_schema.fields}
    rows = [
        (f.name, f.dataType.simpleString(), have.get(f.name), have.get(f.name) == f.dataType.simpleString())
        for f in batch.schema.fields
    ]
    schema = "column_name string, batch_type string, table_type string, passed boolean"
    return batch.sparkSession.createDataFrame(rows, schema)


def enforce(report: DataFrame, what: str = "gate") -> DataFrame:
    """Raise GateFailed when any report row has ``passed`` false; else return it."""
    failed = report.where(~F.col("passed")).limit(1).collect()
    if failed:
        raise GateFailed(f"{what} failed: {failed[0].asDict()}")
    return report


def backdated_files(files: DataFrame) -> DataFrame:
    """Files in landing order per feed, refused when older than an accepted one.

    A refused file is older than the latest accepted date at its turn, so the
    latest date over all earlier files equals the latest over accepted ones, and a
    running maximum decides every file at once.
    """
    w = Window.partitionBy("bronze_table").orderBy("landed_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("batch_date").over(w)
    return files.select(
        "file_id", "bronze_table", "batch_date", "landed_at",
        (latest.isNull() | (F.col("batch_date") >= latest)).alias("accepted"),
    )
