"""A log of the stages of a daily load, so that a restart repeats nothing that succeeded."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakeload.session import unique_suffix
from lakeload.sinks.tables import TableStore

LOG_SCHEMA = "run_id string, bronze_table string, batch_date date, stage string, status string, counts map<string, bigint>"


class StageLog:
    """One run's view of the log: a row per stage attempt, in a bronze table per feed.

    A stage whose success is not recorded, because the run died in between, is run again. Replacing bronze and
    merging into silver give the same tables the second time; an archive folder would hold the rows twice.
    """

    def __init__(self, store: TableStore) -> None:
        self._store = store
        self._run = unique_suffix()
        self._done: dict[str, dict[tuple[dt.date, str], dict[str, int]]] = {}

    def attempts(self, feed: str) -> DataFrame:
        """Every stage attempt of ``feed`` by any run."""
        return self._store.read(self._store.bronze_table(f"{feed}_stages"))

    def _succeeded(self, feed: str) -> dict[tuple[dt.date, str], dict[str, int]]:
        if feed not in self._done:
            known = self._store.exists(self._store.bronze_table(f"{feed}_stages"))
            rows = self.attempts(feed).where("status = 'succeeded'").collect() if known else []
            self._done[feed] = {(r["batch_date"], r["stage"]): r["counts"] for r in rows}
        return self._done[feed]

    def started(self, feed: str, day: dt.date) -> bool:
        """Whether any stage of the feed's day has succeeded."""
        return any(d == day for d, _ in self._succeeded(feed))

    def run(self, feed: str, day: dt.date, stage: str, action: Callable[[], dict[str, int]]) -> dict[str, int]:
        """Do ``action`` unless the stage succeeded before; returns its counts, of now or then."""
        done = self._succeeded(feed)
        if (day, stage) not in done:
            try:
                counts = action()
            except Exception:
                self._record(feed, day, stage, "failed", {})
                raise
            self._record(feed, day, stage, "succeeded", counts)
            done[day, stage] = counts
        return done[day, stage]

    def _record(self, feed: str, day: dt.date, stage: str, status: str, counts: dict[str, int]) -> None:
        row = self._store.spark.createDataFrame([(self._run, feed, day, stage, status, counts)], LOG_SCHEMA)
        self._store.append(self._store.bronze_table(f"{feed}_stages"), row.coalesce(1))
