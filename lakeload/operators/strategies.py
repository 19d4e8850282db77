"""The three load strategies as pure functions ``(target, batch) -> result``.

None of them reads or writes storage: each returns the rows to write, and the
caller (``lakeload.plans``) writes them to a fresh folder or appends them.

* ``scd2``: Type 2 history. Changed keys get their current row closed and a new
  current row; new keys insert; equal and absent keys are untouched. Only current
  rows take part in the join; closed history passes through without a shuffle.
* ``upsert``: Type 1. Changed keys take the batch payload (NULLs included) and a
  new ``Updated_Date``; new keys insert.
* ``insert_only``: only keys the target does not hold are appended.

Batches must be clean (one row per non-NULL key, see ``clean_batch``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.audit import SCD2_AUDIT, UPSERT_AUDIT, RunClock, reject_audit_names, stamp
from lakeload.functions.columns import col
from lakeload.operators.classify import classify

# Row kinds emitted by a merge, used for the load counts.
KEPT, CLOSED, OPENED, INSERTED, UPDATED = "kept", "closed", "opened", "inserted", "updated"


@dataclass(frozen=True)
class MergeResult:
    """Next table state with a ``__kind`` column per row (see the kinds above)."""

    rows: DataFrame
    columns: tuple[str, ...]

    def table(self) -> DataFrame:
        return self.rows.select(*[col(c) for c in self.columns])


def _business(target: DataFrame, audit: Sequence[str]) -> list[str]:
    return [c for c in target.columns if c not in audit]


def _conform(source: DataFrame, target: DataFrame, business: Sequence[str]) -> DataFrame:
    """Project the batch to the target's business columns and types."""
    reject_audit_names(source)
    missing = [c for c in business if c not in source.columns]
    if missing:
        raise ValueError(f"batch lacks target column(s) {missing}")
    types = {f.name: f.dataType for f in target.schema.fields}
    return source.select(*[col(c).cast(types[c]).alias(c) for c in business])


def scd2_initial(source: DataFrame, clock: RunClock) -> DataFrame:
    """First load: every row becomes a current version."""
    return stamp(source, "scd2", clock)


def scd2(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    clock: RunClock,
    *,
    null_safe: bool = True,
    match_history: bool = False,
) -> MergeResult:
    """SCD Type 2 merge of a clean batch into ``target`` (or a first load).

    ``null_safe=False`` restores the legacy change test (a change to or from NULL
    goes unseen); ``match_history=True`` ignores batch rows equal to any stored
    version, current or closed, with NULL never equal (the legacy duplicate check).
    A batch dated before a current version's start raises instead of closing that
    version before it opens.
    """
    if target is None:
        first = scd2_initial(source, clock).withColumn("__kind", F.lit(INSERTED))
        return MergeResult(first, tuple(c for c in first.columns if c != "__kind"))
    business = _business(target, SCD2_AUDIT)
    src = _conform(source, target, business)
    if match_history:
        seen = target.select(*[col(c) for c in business])
        src = src.join(seen, on=[src[c] == seen[c] for c in business], how="left_anti")
    current = target.where(F.col("IsCurrent") == 1)
    closed = target.where((F.col("IsCurrent") != 1) | F.col("IsCurrent").isNull())
    cls = classify(current, src, keys, [c for c in business if c not in keys], null_safe=null_safe)
    out_cols = tuple(target.columns)

    def version(values: dict[str, Column], kind: str) -> Column:
        return F.struct(*[values[c].alias(c) for c in out_cols], F.lit(kind).alias("__kind"))

    kept = version({c: cls.t(c) for c in out_cols}, KEPT)
    start_guard = F.when(
        cls.t("Start_Date") > clock.date(),
        F.raise_error(F.lit(f"batch of {clock.run_date} is older than a current version")),
    )
    closing = {c: cls.t(c) for c in out_cols}
    closing.update(
        End_Date=F.coalesce(start_guard.cast(T.DateType()), clock.date()),
        IsCurrent=F.lit(0).cast(T.IntegerType()),
        JobrunID=clock.id(),
    )
    fresh = {c: cls.s(c) for c in business}
    fresh.update(
        Start_Date=clock.date(),
        End_Date=F.lit(None).cast(T.DateType()),
        IsCurrent=F.lit(1).cast(T.IntegerType()),
        JobrunID=clock.id(),
    )
    out = (
        F.when(cls.outcome == "changed", F.array(version(closing, CLOSED), version(fresh, OPENED)))
        .when(cls.outcome == "new", F.array(version(fresh, INSERTED)))
        .otherwise(F.array(kept))
    )
    merged = cls.frame.select(F.inline(out))
    history = closed.withColumn("__kind", F.lit(KEPT))
    return MergeResult(history.unionByName(merged), out_cols)


def upsert_initial(source: DataFrame, clock: RunClock) -> DataFrame:
    return stamp(source, "upsert", clock)


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    clock: RunClock,
    *,
    null_safe: bool = True,
) -> MergeResult:
    """SCD Type 1 merge of a clean batch into ``target`` (or a first load).

    A changed key takes the whole batch payload, a value may become NULL, and gets
    ``Updated_Date`` of this run; ``Created_Date`` and ``JobrunID`` are kept.
    """
    if target is None:
        first = upsert_initial(source, clock).withColumn("__kind", F.lit(INSERTED))
        return MergeResult(first, tuple(c for c in first.columns if c != "__kind"))
    business = _business(target, UPSERT_AUDIT)
    src = _conform(source, target, business)
    cls = classify(target, src, keys, [c for c in business if c not in keys], null_safe=null_safe)
    take = cls.outcome.isin("new", "changed")
    new = cls.outcome == "new"
    values: dict[str, Column] = {}
    for c in business:
        values[c] = cls.key(c) if c in keys else F.when(take, cls.s(c)).otherwise(cls.t(c))
    values["Created_Date"] = F.when(new, clock.ts()).otherwise(cls.t("Created_Date"))
    values["Updated_Date"] = F.when(take, clock.ts()).otherwise(cls.t("Updated_Date"))
    values["JobrunID"] = F.when(new, clock.id()).otherwise(cls.t("JobrunID"))
    kind = (
        F.when(new, F.lit(INSERTED)).when(cls.outcome == "changed", F.lit(UPDATED)).otherwise(F.lit(KEPT))
    )
    out_cols = tuple(target.columns)
    rows = cls.frame.select(*[values[c].alias(c) for c in out_cols], kind.alias("__kind"))
    return MergeResult(rows, out_cols)


def insert_only_initial(source: DataFrame, clock: RunClock) -> DataFrame:
    return stamp(source, "insert_only", clock)


def insert_only(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    clock: RunClock,
) -> DataFrame:
    """Rows to append: batch rows whose key the target does not hold, stamped.

    Unlike the merges this returns only the new rows; existing rows are never
    rewritten.
    """
    if target is None:
        return insert_only_initial(source, clock)
    reject_audit_names(source)
    types = {f.name: f.dataType for f in target.schema.fields}
    business = [c for c in target.columns if c not in ("Start_Date", "JobrunID")]
    missing = [k for k in keys if k not in source.columns]
    if missing:
        raise ValueError(f"batch lacks key column(s) {missing}")
    src = source.select(
        *[
            (col(c) if c in source.columns else F.lit(None)).cast(types[c]).alias(c)
            for c in business
        ]
    )
    known = target.select(*[col(k) for k in keys])
    fresh = src.join(known, on=list(keys), how="left_anti")
    return stamp(fresh, "insert_only", clock)
