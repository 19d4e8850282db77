"""lakeload: a manifest-driven batch loader for Apache Spark.

Source batches (CSV files, spreadsheet workbooks or existing tables) are landed in
raw ``bronze`` tables, gated on their keys, guarded against replays, archived as
dated CSV, and folded into curated ``silver`` tables with one of three strategies:

* SCD Type 2 history (``scd2``),
* SCD Type 1 upsert (``upsert``),
* insert-only append (``insert_only``).

Every strategy is a plain DataFrame transformation from ``(target, batch)`` to the
next table state; writes go to a fresh folder and the catalog is repointed, so a
failed load never leaves a half-written table behind.
"""

from lakeload.functions.audit import RunClock
from lakeload.operators.cleaning import clean_batch, split_batch
from lakeload.operators.strategies import insert_only, scd2, upsert

__all__ = ["RunClock", "clean_batch", "split_batch", "scd2", "upsert", "insert_only"]
