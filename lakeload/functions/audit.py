"""Audit columns and the run clock.

Each run has one injectable timestamp; every audit value of that run derives from
it, so a run stamps the same instant everywhere and can be replayed exactly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Audit column names per strategy, in the order they are appended to a table.
SCD2_AUDIT = ("Start_Date", "End_Date", "IsCurrent", "JobrunID")
UPSERT_AUDIT = ("Created_Date", "Updated_Date", "JobrunID")
INSERT_ONLY_AUDIT = ("Start_Date", "JobrunID")
ALL_AUDIT = ("Start_Date", "End_Date", "IsCurrent", "JobrunID", "Created_Date", "Updated_Date")

STRATEGY_NAMES = {"SCD-Type2": "scd2", "Upsert": "upsert", "Insertsonly": "insert_only"}


def audit_columns(strategy: str) -> tuple[str, ...]:
    return {"scd2": SCD2_AUDIT, "upsert": UPSERT_AUDIT, "insert_only": INSERT_ONLY_AUDIT}[strategy]


@dataclass(frozen=True)
class RunClock:
    """The instant a load runs at, in UTC."""

    run_ts: dt.datetime

    def __post_init__(self) -> None:
        ts = self.run_ts
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        object.__setattr__(self, "run_ts", ts.astimezone(dt.timezone.utc))

    @classmethod
    def at_date(cls, day: dt.date) -> "RunClock":
        """A run at 00:00:00 UTC of ``day``."""
        return cls(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))

    @classmethod
    def now(cls) -> "RunClock":
        return cls(dt.datetime.now(dt.timezone.utc))

    @property
    def run_date(self) -> dt.date:
        return self.run_ts.date()

    @property
    def run_id(self) -> int:
        """JobrunID: the run date as the integer yyyyMMdd."""
        return int(self.run_ts.strftime("%Y%m%d"))

    def ts(self) -> Column:
        return F.lit(self.run_ts).cast(T.TimestampType())

    def date(self) -> Column:
        return F.lit(self.run_date).cast(T.DateType())

    def id(self) -> Column:
        return F.lit(self.run_id).cast(T.IntegerType())


def stamp(df: DataFrame, strategy: str, clock: RunClock) -> DataFrame:
    """Append the audit columns a first load of ``strategy`` gives every row."""
    reject_audit_names(df)
    if strategy == "scd2":
        cols = {
            "Start_Date": clock.date(),
            "End_Date": F.lit(None).cast(T.DateType()),
            "IsCurrent": F.lit(1).cast(T.IntegerType()),
            "JobrunID": clock.id(),
        }
    elif strategy == "upsert":
        cols = {"Created_Date": clock.ts(), "Updated_Date": clock.ts(), "JobrunID": clock.id()}
    elif strategy == "insert_only":
        cols = {"Start_Date": clock.ts(), "JobrunID": clock.id()}
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return df.withColumns(cols)


def reject_audit_names(df: DataFrame) -> None:
    clash = [c for c in df.columns if c in ALL_AUDIT]
    if clash:
        raise ValueError(f"source batch already uses audit column name(s) {clash}")
