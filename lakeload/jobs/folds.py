"""Folds of the daily feeds into their silver tables.

Member snapshots build an SCD Type 2 history, store prices a Type 1 table keyed on
(store_id, sku_code), and shipments an insert-only table. Each batch date is one
run at 00:00:00 UTC of that date, and the silver table is written after each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.audit import RunClock
from lakeload.jobs.common import MEMBER, PRICE, SHIPMENT, Feed, new_store
from lakeload.operators.cleaning import clean_batch
from lakeload.operators.strategies import insert_only_initial, scd2_initial, upsert_initial
from lakeload.plans.bucketed import fold_into_buckets
from lakeload.plans.fold import LoadCounts, batch_dates, fold_batches
from lakeload.plans.spec import LoadSpec
from lakeload.sinks.tables import TableStore


def fold_feed(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    *,
    last: int | None = None,
    strategy: str | None = None,
    store: TableStore | None = None,
    null_safe: bool = True,
    match_history: bool = False,
) -> tuple[TableStore, str, list[LoadCounts]]:
    """Fold the feed's batches (all, or the ``last`` earliest) into silver."""
    batches = feed.batches(spark, folder)
    store = store or new_store(spark, f"fold-{feed.name}")
    spec = feed.spec(batches)
    if strategy:
        spec = LoadSpec(spec.bronze_table, strategy, spec.keys, business=spec.business)
    if last is not None:
        dates = batch_dates(batches)[:last]
        batches = batches.where(F.col("batch_date").isin(dates))
    counts = fold_batches(store, spec, batches, null_safe=null_safe, match_history=match_history)
    return store, store.qualify_target(spec.silver_name), counts


def _initial(spark: SparkSession, folder: str, feed: Feed, stamp) -> DataFrame:
    batches = feed.batches(spark, folder)
    first = batch_dates(batches)[0]
    business = feed.business(batches)
    clean = clean_batch(batches.where(F.col("batch_date") == F.lit(first)), feed.keys, business)
    store = new_store(spark, f"initial-{feed.name}")
    name = store.silver_table(feed.name)
    store.replace(name, stamp(clean, RunClock.at_date(first)))
    return store.read(name)


def scd2_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Member history created from the first member batch: all current versions."""
    return _initial(spark, folder, MEMBER, scd2_initial)


def upsert_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Price table created from the first price batch."""
    return _initial(spark, folder, PRICE, upsert_initial)


def insert_only_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment table created from the first shipment batch."""
    return _initial(spark, folder, SHIPMENT, insert_only_initial)


def _folded(spark: SparkSession, folder: str, feed: Feed, **kw) -> DataFrame:
    store, name, _ = fold_feed(spark, folder, feed, **kw)
    return store.read(name)


def scd2_two_day_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Member history after the first two batches: a first load and one merge."""
    return _folded(spark, folder, MEMBER, last=2)


def scd2_fold_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Member SCD2 history after every member batch, in date order."""
    return _folded(spark, folder, MEMBER)


def scd2_legacy_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Member history under the legacy comparison: NULL never equal, any past
    version matching a batch row makes it ignored."""
    return _folded(spark, folder, MEMBER, null_safe=False, match_history=True)


def scd2_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """SCD2 history of store prices on the key pair (store_id, sku_code)."""
    return _folded(spark, folder, PRICE, strategy="scd2")


def upsert_fold_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Store price table (Type 1) after every price batch."""
    return _folded(spark, folder, PRICE)


def upsert_legacy_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Store price table under the legacy change test (NULL changes unseen)."""
    return _folded(spark, folder, PRICE, null_safe=False)


def insert_only_fold_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment table after appending each batch's unseen keys."""
    return _folded(spark, folder, SHIPMENT)


def bucketed_silver_merge(spark: SparkSession, folder: str, buckets: int = 16) -> DataFrame:
    """Member history and store prices, each folded into a silver table stored in buckets by key.

    Returns the rows of both tables, with ``bronze_table`` telling them apart. A merge moves only its batch, and
    buckets in which it changes nothing keep their files.
    """
    tables = []
    for feed in (MEMBER, PRICE):
        batches = feed.batches(spark, folder)
        days = [(d, batches.where(F.col("batch_date") == F.lit(d))) for d in batch_dates(batches)]
        table, _ = fold_into_buckets(new_store(spark, f"bucketed-{feed.name}"), feed.spec(batches), days, buckets)
        tables.append(table.read().select(F.lit(feed.name).alias("bronze_table"), "*"))
    both = tables[0].unionByName(tables[1], allowMissingColumns=True)
    return both.select(*[c for c in both.columns if c != "JobrunID"], "JobrunID")
