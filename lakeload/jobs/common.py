"""Shared pieces of the ready-made jobs: source tables, feeds and stores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeload.plans.spec import LoadSpec
from lakeload.session import run_folder, unique_suffix
from lakeload.sinks.tables import TableStore


def source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A source table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A store with its own folder and database names, so runs never collide."""
    sfx = unique_suffix()
    return TableStore(spark, run_folder(spark, label), bronze=f"bronze_{sfx}", silver=f"silver_{sfx}")


@dataclass(frozen=True)
class Feed:
    """A daily feed: its batch table, bronze name, strategy, keys and non-business columns."""

    name: str
    table: str
    strategy: str
    keys: tuple[str, ...]
    extra: tuple[str, ...] = ("batch_date",)

    def batches(self, spark: SparkSession, folder: str) -> DataFrame:
        return source(spark, folder, self.table)

    def business(self, batches: DataFrame) -> list[str]:
        return [c for c in batches.columns if c not in self.extra]

    def spec(self, batches: DataFrame) -> LoadSpec:
        return LoadSpec(self.name, self.strategy, self.keys, business=tuple(self.business(batches)))


MEMBER = Feed("member", "member_batches", "scd2", ("member_id",), ("batch_date", "source_file"))
PRICE = Feed("price", "price_batches", "upsert", ("store_id", "sku_code"))
SHIPMENT = Feed("shipment", "shipment_batches", "insert_only", ("shipment_id",))
FEEDS = (MEMBER, PRICE, SHIPMENT)
