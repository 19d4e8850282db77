"""Member history jobs: legacy conversion, integrity checks and history views.

Views of the folded member history rebuild it in one window pass from the member
batches (``scd2_history``), which yields the same rows as the date-by-date fold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.columns import col
from lakeload.functions.dates import utc_date
from lakeload.jobs.common import FEEDS, MEMBER, SHIPMENT, new_store, source
from lakeload.operators import history as H
from lakeload.operators.churn import changed_column_names, classify_batches, keyed_changes
from lakeload.operators.cleaning import conflicting_keys, split_delivered
from lakeload.plans.fold import batch_dates, fold_batches
from lakeload.plans.spec import LoadSpec

AS_OF_DEFAULT = dt.date(2025, 6, 6)



def member_history(spark: SparkSession, folder: str) -> DataFrame:
    """The folded member SCD2 history, rebuilt in one pass."""
    batches = MEMBER.batches(spark, folder)
    return H.scd2_history(batches, MEMBER.keys, MEMBER.business(batches))


def _business(spark: SparkSession, folder: str) -> list[str]:
    return MEMBER.business(MEMBER.batches(spark, folder))


def legacy_history_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Old-format member history with End_Date as a nullable date."""
    return H.normalize_legacy(source(spark, folder, "member_history_legacy"))


def history_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose stored history breaks SCD2 rules, with counts per rule."""
    return H.integrity_report(legacy_history_normalize(spark, folder), MEMBER.keys)


def history_legacy_format_export(spark: SparkSession, folder: str) -> DataFrame:
    """The folded member history in the old format, open End_Date as 'null'."""
    return H.export_legacy(member_history(spark, folder))


def history_as_of(spark: SparkSession, folder: str, day: dt.date = AS_OF_DEFAULT) -> DataFrame:
    """Each member's version in force at the end of ``day``."""
    return H.as_of(member_history(spark, folder), day, _business(spark, folder))


def current_members(spark: SparkSession, folder: str) -> DataFrame:
    """The open version of every member, without audit columns."""
    hist = member_history(spark, folder)
    return H.current_rows(hist).select(*[col(c) for c in _business(spark, folder)])


def history_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Versions opened and closed, new members and rows in force per batch date."""
    batches = MEMBER.batches(spark, folder)
    hist = H.scd2_history(batches, MEMBER.keys, MEMBER.business(batches))
    return H.change_counts(hist, batches.select("batch_date"), MEMBER.keys)


def attribute_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload column, how many version changes altered it."""
    business = _business(spark, folder)
    payload = [c for c in business if c not in MEMBER.keys]
    return H.attribute_changes(member_history(spark, folder), MEMBER.keys, payload)


def history_collapse_noop_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Member history with runs of versions differing only in updated_at merged."""
    return H.collapse_runs(member_history(spark, folder), MEMBER.keys, ("updated_at",))


def batch_change_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Every member of every batch (or held before it): new, changed, equal or absent."""
    batches = MEMBER.batches(spark, folder)
    return classify_batches(batches, MEMBER.keys, MEMBER.business(batches), batch_dates(batches))


def changed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """For each member change, the payload columns that changed, in column order."""
    batches = MEMBER.batches(spark, folder)
    business = MEMBER.business(batches)
    payload = [c for c in business if c not in MEMBER.keys]
    changes = keyed_changes(batches, MEMBER.keys, business)
    return changes.where(F.col("outcome") == "changed").select(
        "batch_date", "member_id", changed_column_names(payload).alias("changed_columns")
    )


def shipment_member_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded shipment with the member's tier and city in force when it shipped.

    Shipments with no member_id cannot match and skip the join, so a flood of NULL
    ids never lands on one reducer.
    """
    ships = SHIPMENT.batches(spark, folder)
    facts = H.insert_only_state(ships, SHIPMENT.keys, SHIPMENT.business(ships)).select(
        "shipment_id", "member_id", "shipped_at", "store_id"
    )
    hist = member_history(spark, folder).select(
        F.col("member_id").alias("__m"), "tier", "city", "Start_Date", "End_Date"
    )
    keyed = facts.where(F.col("member_id").isNotNull()).withColumn("__day", utc_date(F.col("shipped_at")))
    matched = keyed.join(
        hist,
        (keyed["member_id"] == hist["__m"])
        & (hist["Start_Date"] <= keyed["__day"])
        & (hist["End_Date"].isNull() | (hist["End_Date"] > keyed["__day"])),
        "left",
    )
    out_cols = [
        "shipment_id", "member_id", "shipped_at", "store_id",
        F.col("tier").alias("member_tier"), F.col("city").alias("member_city"),
        F.col("Start_Date").alias("version_start"),
    ]
    unmatched = facts.where(F.col("member_id").isNull()).select(
        "shipment_id", "member_id", "shipped_at", "store_id",
        F.lit(None).cast("string").alias("member_tier"), F.lit(None).cast("string").alias("member_city"),
        F.lit(None).cast("date").alias("version_start"),
    )
    return matched.select(*out_cols).unionByName(unmatched)


def member_batch_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Member batch rows that cannot load (NULL key, conflicting repeats), with reason.

    The batches of all daily feeds are split in the same way, and both parts of each written: the loadable rows to
    ``<feed>_loadable``, the others to ``<feed>_set_aside``.
    """
    store = new_store(spark, "batch-quarantine")
    for feed in FEEDS:
        batches = feed.batches(spark, folder)
        conflicts = store.bronze_table(f"{feed.name}_conflicts")
        store.replace(conflicts, conflicting_keys(batches, feed.keys, feed.business(batches)))
        loadable, set_aside = split_delivered(batches, feed.keys, store.read(conflicts))
        store.replace(store.bronze_table(f"{feed.name}_loadable"), loadable)
        store.replace(store.bronze_table(f"{feed.name}_set_aside"), set_aside)
    found = store.read(store.bronze_table(f"{MEMBER.name}_set_aside"))
    return found.select(*[col(c) for c in MEMBER.batches(spark, folder).columns], "reason")


def legacy_history_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Member SCD2 loading resumed on top of the old-format history.

    Members with more than one current legacy row are left out: their legacy rows
    stay as they are and their batch rows are set aside as 'ambiguous_history'.
    """
    legacy = H.normalize_legacy(source(spark, folder, "member_history_legacy")).drop("end_date_unreadable")
    batches = MEMBER.batches(spark, folder)
    business = MEMBER.business(batches)
    store = new_store(spark, "legacy-resume")
    ambiguous = (
        legacy.groupBy("member_id").agg(F.count(F.when(F.col("IsCurrent") == 1, 1)).alias("__cur"))
        .where(F.col("__cur") > 1).select("member_id")
    )
    name = store.silver_table(MEMBER.name)
    held = store.silver_table("member_ambiguous_history")
    amb_rows = legacy.join(ambiguous, "member_id", "left_semi")
    store.replace(name, legacy.join(ambiguous, "member_id", "left_anti"))
    set_aside = batches.join(ambiguous, "member_id", "left_semi").withColumn("reason", F.lit("ambiguous_history"))
    store.replace(held, set_aside)
    loadable = batches.join(ambiguous, "member_id", "left_anti")
    fold_batches(store, LoadSpec(MEMBER.name, "scd2", MEMBER.keys, business=tuple(business)), loadable)
    return store.read(name).unionByName(amb_rows)
