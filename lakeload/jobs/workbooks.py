"""Load workbook sheets into the silver tables that a manifest maps them to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.audit import RunClock
from lakeload.operators.cleaning import clean_batch
from lakeload.plans.fold import load_clean_batch
from lakeload.plans.spec import LoadSpec
from lakeload.sinks.tables import TableStore
from lakeload.sources.workbook import typed_sheet

# Columns of the reference sheets that can be loaded.
REFERENCE_COLUMNS = {
    "stores": {
        "store_id": "bigint", "store_name": "string", "city": "string", "opened_on": "date", "is_open": "boolean",
        "manager_email": "string", "region_code": "string",
    },
    "regions": {"region_code": "string", "region_name": "string", "active": "boolean"},
    "currencies": {"currency": "string", "rate_to_eur": "double", "as_of": "date"},
}


def upsert_sheets(
    store: TableStore, rows: DataFrame, specs: Sequence[LoadSpec], clock: RunClock, book_col: str = "workbook_id"
) -> DataFrame:
    """Upsert each workbook's sheets into the targets of ``specs``, as if the workbooks came one by one in ascending order.

    Every workbook's sheet is cleaned as a batch of its own, and a key that several workbooks hold takes the values of the last.
    So each target is written once, however many workbooks there are. All specs must be upserts.
    Returns the rows of all targets without audit columns, led by target_table.
    """
    if any(spec.strategy != "upsert" for spec in specs):
        raise ValueError("workbook sheets can only be upserted")
    for spec in specs:
        columns = REFERENCE_COLUMNS[spec.bronze_table]
        sheet = typed_sheet(rows, spec.bronze_table, columns, book_col)
        clean = clean_batch(sheet, [book_col, *spec.keys], [book_col, *columns])
        last = clean.groupBy(*spec.keys).agg(F.max_by(F.struct(*columns), book_col).alias("last")).select("last.*")
        load_clean_batch(store, spec, last, clock)
    every = {c: t for columns in REFERENCE_COLUMNS.values() for c, t in columns.items()}
    out = None
    for spec in specs:
        held = store.read(store.qualify_target(spec.silver_name))
        part = held.select(
            F.lit(spec.silver_name).alias("target_table"),
            *[(F.col(c) if c in held.columns else F.lit(None)).cast(t).alias(c) for c, t in every.items()],
        )
        out = part if out is None else out.unionByName(part)
    return out
