"""Recover lost tables from what the loader keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.jobs.common import MEMBER, new_store
from lakeload.plans.daily import FeedInput, run_daily
from lakeload.plans.rebuild import rebuild_silver


def rebuild_history_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Load every member batch, lose the silver table, and rebuild it from the CSV archive and bronze alone."""
    store = new_store(spark, "rebuild")
    batches = MEMBER.batches(spark, folder)
    spec, root = MEMBER.spec(batches), f"{store.root}/archive"
    reports = run_daily(spark, store, [FeedInput(spec, batches)], root, mode="quarantine")
    lost = store.qualify_target(spec.silver_name)
    spark.sql(f"DROP TABLE {lost}")
    return store.read(rebuild_silver(store, spec, root, [r.batch_date for r in reports if r.status == "loaded"]))
