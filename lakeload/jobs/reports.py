"""Reports over the daily feeds: key gates, duplicates, churn, resends and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.columns import all_present, col
from lakeload.functions.fingerprint import row_fingerprint
from lakeload.functions.keys import glued_key, key_text
from lakeload.jobs.common import FEEDS, MEMBER, PRICE, SHIPMENT, Feed, new_store, source
from lakeload.operators.churn import churn_counts, keyed_changes
from lakeload.operators.gates import enforce, key_report
from lakeload.plans.fold import batch_dates
from lakeload.plans.key_summaries import distinct_keys_by_range, store_key_summaries
from lakeload.sinks.tables import TableStore

COMPARE_WITH = {"scd2": "latest", "upsert": "latest", "insert_only": "first"}


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def raw_validation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Key gate report per feed and batch date: rows, NULL-key rows, excess rows."""
    frames = []
    for feed in FEEDS:
        rep = key_report(feed.batches(spark, folder), feed.keys, by=["batch_date"])
        frames.append(rep.select(F.lit(feed.name).alias("bronze_table"), "*"))
    return _stack(frames)


def validate_feeds(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Write the key gate report to the bronze table ``validation``, then raise GateFailed if any batch failed."""
    name = store.bronze_table("validation")
    store.replace(name, raw_validation_run(spark, folder))
    return enforce(store.read(name), "key gate")


def lineitem_key_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Key gate on lineitem with the composite key (l_orderkey, l_linenumber)."""
    return key_report(source(spark, folder, "lineitem"), ["l_orderkey", "l_linenumber"])


def _duplicate_groups(feed: Feed, batches: DataFrame) -> DataFrame:
    group = ["batch_date", *feed.keys]
    rest = [c for c in batches.columns if c not in group]
    variants = batches.groupBy(*[col(c) for c in group + rest]).agg(F.count(F.lit(1)).alias("__n"))
    groups = variants.groupBy(*[col(c) for c in group]).agg(
        F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    key_2 = key_text(feed.keys[1]) if len(feed.keys) > 1 else F.lit(None).cast("string")
    return groups.where(F.col("rows") > 1).select(
        F.lit(feed.name).alias("bronze_table"),
        "batch_date",
        key_text(feed.keys[0]).alias("key_1"),
        key_2.alias("key_2"),
        "rows",
        "distinct_rows",
    )


def duplicate_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on more than one row within one batch, with their row and variant counts."""
    return _stack([_duplicate_groups(f, f.batches(spark, folder)) for f in FEEDS])


def distinct_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct key tuples per feed, NULL counting as a value, and without NULLs."""
    frames = []
    for feed in FEEDS:
        keys = feed.batches(spark, folder).select(*[col(k) for k in feed.keys]).distinct()
        frames.append(
            keys.agg(
                F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
                F.count(F.when(all_present(feed.keys), 1)).cast("bigint").alias("distinct_keys_without_null"),
            ).select(F.lit(feed.name).alias("bronze_table"), "*")
        )
    return _stack(frames)


def approx_distinct_keys(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL key tuples per feed (fixed memory)."""
    frames = []
    for feed in FEEDS:
        b = feed.batches(spark, folder).where(all_present(feed.keys))
        key = F.struct(*[col(k) for k in feed.keys])
        frames.append(
            b.agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_distinct_keys")).select(
                F.lit(feed.name).alias("bronze_table"), "*"
            )
        )
    return _stack(frames)


def distinct_keys_any_range(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-NULL key tuples of each feed, for every range of its batch dates.

    Each batch is read once, for a summary of fixed size; the ranges are answered from the stored summaries.
    """
    store = new_store(spark, "key-summaries")
    for feed in FEEDS:
        store_key_summaries(store, feed.name, feed.batches(spark, folder), feed.keys)
    return distinct_keys_by_range(store)


def merge_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """(store_id, sku_code) pairs whose separator-less glued key is not unique."""
    pairs = (
        PRICE.batches(spark, folder)
        .where(all_present(PRICE.keys))
        .select("store_id", "sku_code")
        .distinct()
        .withColumn("merge_key", glued_key(PRICE.keys))
    )
    shared = pairs.groupBy("merge_key").agg(F.count(F.lit(1)).alias("__pairs")).where("__pairs > 1")
    return pairs.join(shared.select("merge_key"), "merge_key", "left_semi").select("store_id", "sku_code", "merge_key")


def key_churn_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and batch date: keys new, changed, equal and absent against the target."""
    frames = []
    for feed in FEEDS:
        b = feed.batches(spark, folder)
        counts = churn_counts(b, feed.keys, feed.business(b), batch_dates(b), compare_with=COMPARE_WITH[feed.strategy])
        frames.append(counts.select(F.lit(feed.name).alias("bronze_table"), "*"))
    return _stack(frames)


def resent_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments sent again after loading, and whether the resend differs."""
    b = SHIPMENT.batches(spark, folder)
    ch = keyed_changes(b, SHIPMENT.keys, SHIPMENT.business(b), compare_with="first")
    return ch.where(F.col("__ref").isNotNull()).select(
        "batch_date",
        "shipment_id",
        F.col("__first_date").alias("first_batch_date"),
        (F.col("outcome") == "changed").alias("payload_differs"),
        F.col("__ref.status").alias("loaded_status"),
        F.col("status").alias("resent_status"),
    )


def already_loaded_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each price batch that the price table already held exactly."""
    b = PRICE.batches(spark, folder)
    ch = keyed_changes(b, PRICE.keys, PRICE.business(b))
    return ch.where(F.col("outcome") == "equal").select("batch_date", "store_id", "sku_code")


def price_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the price keys it inserted or updated, with list price before and after."""
    b = PRICE.batches(spark, folder)
    ch = keyed_changes(b, PRICE.keys, PRICE.business(b))
    return ch.where(F.col("outcome").isin("new", "changed")).select(
        "batch_date",
        "store_id",
        "sku_code",
        F.when(F.col("outcome") == "new", "insert").otherwise("update").alias("action"),
        F.col("__ref.list_price").alias("old_list_price"),
        F.col("list_price").alias("new_list_price"),
    )


def approx_batch_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each batch's rows that repeat a row of the previous batch unchanged.

    Rows are matched by 64-bit NULL-aware fingerprints, so only 16 bytes per row
    are shuffled; the error from fingerprint collisions is far below 5%.
    """
    frames = []
    for feed in (MEMBER, PRICE):
        b = feed.batches(spark, folder)
        dates = batch_dates(b)
        if len(dates) < 2:
            continue
        nxt = F.create_map(*[x for pair in zip(dates, dates[1:]) for x in (F.lit(pair[0]), F.lit(pair[1]))])
        fp = b.select("batch_date", row_fingerprint(feed.business(b)).alias("__fp"))
        prev = fp.select(nxt[F.col("batch_date")].alias("batch_date"), "__fp").where(
            F.col("batch_date").isNotNull()
        ).distinct()
        marked = fp.where(F.col("batch_date") > F.lit(dates[0])).join(
            prev.withColumn("__seen", F.lit(True)), ["batch_date", "__fp"], "left"
        )
        frames.append(
            marked.groupBy("batch_date").agg(
                (F.count("__seen") / F.count(F.lit(1))).cast("double").alias("approx_overlap")
            ).select(F.lit(feed.name).alias("bronze_table"), "batch_date", "approx_overlap")
        )
    return _stack(frames)
