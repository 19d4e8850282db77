"""Apply batches to a silver table one at a time, writing the table after each.

This is the loader's core loop. The list of batch dates is the only thing brought
to the driver; every batch is filtered from its source (so a date-partitioned
source is pruned), cleaned, merged and written by Spark. Writing after each batch
also cuts the lineage, so a lost executor never replays earlier batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeload.functions.audit import RunClock
from lakeload.functions.columns import col
from lakeload.functions.widening import common_type, with_types
from lakeload.operators.cleaning import clean_batch
from lakeload.operators.gates import schema_report
from lakeload.operators.strategies import CLOSED, INSERTED, OPENED, UPDATED, insert_only, scd2, upsert
from lakeload.plans.spec import LoadSpec
from lakeload.session import unique_suffix
from lakeload.sinks.tables import TableStore


@dataclass(frozen=True)
class LoadCounts:
    """What one batch did to its silver table."""

    batch_date: dt.date
    rows_inserted: int
    rows_updated: int
    silver_rows: int


def batch_dates(batches: DataFrame, date_col: str = "batch_date") -> list[dt.date]:
    """Distinct batch dates in ascending order (one small aggregate)."""
    return [r[0] for r in batches.select(col(date_col)).distinct().orderBy(col(date_col)).collect()]


def load_clean_batch(
    store: TableStore,
    spec: LoadSpec,
    clean: DataFrame,
    clock: RunClock,
    *,
    null_safe: bool = True,
    match_history: bool = False,
    again: bool = False,
    before: DataFrame | None = None,
) -> LoadCounts:
    """Merge or append one clean batch into the spec's silver table and write it.

    With ``again``, what an earlier run of this date did is replaced: the batch is merged into ``before``, the table as it was
    then (None if there was none).
    """
    name = store.qualify_target(spec.silver_name)
    target = before if again else store.read(name) if store.exists(name) else None
    obs = Observation(f"load_{spec.bronze_table}_{clock.run_id}_{unique_suffix()}")
    if spec.strategy == "insert_only":
        if not again and target is not None and any(c not in target.columns for c in clean.columns):
            store.add_columns(name, clean.schema)
            target = store.read(name)
        rows = insert_only(target, clean, spec.keys, clock)
        rows = rows.observe(obs, F.count(F.lit(1)).alias("inserted"))
        held = 0 if target is None else target.count()
        if again:
            store.replace(name, rows if target is None else target.unionByName(rows, allowMissingColumns=True))
        else:
            store.append(name, rows)
        inserted = int(obs.get["inserted"])
        return LoadCounts(clock.run_date, inserted, 0, held + inserted)
    if spec.strategy == "scd2":
        result = scd2(target, clean, spec.keys, clock, null_safe=null_safe, match_history=match_history)
        updated_kind = CLOSED
    else:
        result = upsert(target, clean, spec.keys, clock, null_safe=null_safe)
        updated_kind = UPDATED
    kind = F.col("__kind")
    observed = result.rows.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(kind.isin(INSERTED, OPENED), 1)).alias("inserted"),
        F.count(F.when(kind == updated_kind, 1)).alias("updated"),
    )
    store.replace(name, observed.select(*[col(c) for c in result.columns]))
    m = obs.get
    return LoadCounts(clock.run_date, int(m["inserted"]), int(m["updated"]), int(m["rows"]))


def fold_batches(
    store: TableStore,
    spec: LoadSpec,
    batches: DataFrame | Iterable[tuple[dt.date, DataFrame]],
    *,
    date_col: str = "batch_date",
    null_safe: bool = True,
    match_history: bool = False,
) -> list[LoadCounts]:
    """Fold batches into ``spec``'s silver table in ascending date order.

    ``batches`` is a frame with a ``date_col`` column (one batch per date) or a
    sequence of ``(run date, batch)`` pairs. Each batch is cleaned, applied at
    00:00:00 UTC of its date, and the table written before the next batch.
    """
    if isinstance(batches, DataFrame):
        business = list(spec.business or [c for c in batches.columns if c != date_col])
        items: Sequence[tuple[dt.date, DataFrame]] = [
            (d, batches.where(col(date_col) == F.lit(d)).select(*[col(c) for c in business]))
            for d in batch_dates(batches, date_col)
        ]
    else:
        items = sorted(batches, key=lambda x: x[0])
    counts = []
    for day, batch in items:
        business = list(spec.business or batch.columns)
        clean = clean_batch(batch, spec.keys, business)
        counts.append(
            load_clean_batch(
                store, spec, clean, RunClock.at_date(day), null_safe=null_safe, match_history=match_history
            )
        )
    return counts


def fold_fitting_batches(
    store: TableStore, spec: LoadSpec, batches: Iterable[tuple[dt.date, DataFrame]]
) -> dict[dt.date, list[str]]:
    """As ``fold_batches``, but a batch is loaded only if its columns fit the silver table.

    Every column of the batch must be in the table with exactly the same type, in any order. A batch that
    doesn't fit is refused whole: silver keeps its files, and the columns at fault, with both types, are added to the
    table ``refused_columns``. Returns each date's columns at fault, none for a loaded batch.
    """
    name = store.qualify_target(spec.silver_name)
    faults: dict[dt.date, list[str]] = {}
    for day, batch in sorted(batches, key=lambda x: x[0]):
        faults[day] = []
        if store.exists(name):
            misfits = schema_report(batch, store.read(name).schema).where(~F.col("passed")).drop("passed")
            faults[day] = [r["column_name"] for r in misfits.collect()]
            if faults[day]:
                where = [F.lit(spec.silver_name).alias("table_name"), F.lit(day).alias("batch_date")]
                store.append(store.silver_table("refused_columns"), misfits.select(*where, "*"))
                continue
        load_clean_batch(store, spec, clean_batch(batch, spec.keys), RunClock.at_date(day))
    return faults


def fold_widening_batches(
    store: TableStore, spec: LoadSpec, batches: Iterable[tuple[dt.date, DataFrame]]
) -> list[LoadCounts]:
    """As ``fold_batches``, but a column's type may differ from batch to batch.

    The table takes the wider type (``common_type``) before the merge that needs it and never goes back. Values are compared
    after widening, so a new type alone changes no row. A value that the wider type can't hold exactly stops the load.
    """
    name = store.qualify_target(spec.silver_name)
    counts = []
    for day, batch in sorted(batches, key=lambda x: x[0]):
        types = {}
        if store.exists(name):
            held = {f.name: f.dataType for f in store.read(name).schema.fields}
            types = {f.name: common_type(held[f.name], f.dataType) for f in batch.schema.fields if f.name in held}
            store.widen(name, types)
        clean = clean_batch(with_types(batch, types), spec.keys, list(spec.business or batch.columns))
        counts.append(load_clean_batch(store, spec, clean, RunClock.at_date(day)))
    return counts
