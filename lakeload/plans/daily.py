"""The whole daily load: gates, replay guard, archive, bronze and silver.

For each batch date in ascending order, and each feed:

1. key gates on every batch of the day (one pass each), before any write;
2. the replay guard, where silver exists: a batch whose rows are all held by
   silver already is refused;
3. the rows bronze holds are appended to the dated CSV archive;
4. bronze is replaced by the batch;
5. the clean batch is folded into silver by the feed's strategy.

In ``gate`` mode a failed gate or guard rejects the whole day for every feed. In
``quarantine`` mode batches are split instead: NULL-key and conflicting rows go
to a quarantine table and the clean rows load. In ``clean`` mode batches are
cleaned silently (the fold rules) and bronze keeps the raw batch.

With a ``StageLog``, a load that failed midway can be started again: stages that succeeded
are not repeated, and feeds that are already loaded don't block the day.
Reports are collected on the driver, one small row per feed and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.audit import RunClock
from lakeload.functions.columns import col
from lakeload.operators.cleaning import BatchSplit, clean_batch, rejected_rows, repeated_keys, split_repeated
from lakeload.operators.gates import key_report, replay_report
from lakeload.plans.fold import LoadCounts, load_clean_batch
from lakeload.plans.spec import LoadSpec
from lakeload.plans.stages import StageLog
from lakeload.session import unique_suffix
from lakeload.sinks.archive import archive, archive_folder
from lakeload.sinks.tables import TableStore

#: Up to so many keys that stand on several rows are sent to every task.
FEW_KEYS = 100_000


@dataclass
class FeedInput:
    """A feed's spec and its batches (a frame with a ``batch_date`` column)."""

    spec: LoadSpec
    batches: DataFrame

    @property
    def business(self) -> list[str]:
        return list(self.spec.business or [c for c in self.batches.columns if c != "batch_date"])

    @property
    def carried(self) -> list[str]:
        """Columns that describe the delivery, such as the source file: kept with rows set aside, never loaded."""
        return [c for c in self.batches.columns if c != "batch_date" and c not in self.business]

    def batch(self, day: dt.date) -> DataFrame:
        return self.batches.where(F.col("batch_date") == F.lit(day)).select(*[col(c) for c in self.business])


@dataclass
class DayReport:
    bronze_table: str
    batch_date: dt.date
    status: str = "loaded"
    rows_in: int = 0
    rows_quarantined: int = 0
    repeats_dropped: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    silver_rows: int = 0
    already_loaded_rows: int = 0
    guard_passed: bool | None = None
    archive_path: str | None = None
    archived_rows: int = 0
    gate: dict = field(default_factory=dict)


def quarantine_table(store: TableStore, spec: LoadSpec) -> str:
    """The table of a feed's rows set aside: the original row, ``reason`` and ``batch_date``."""
    return store.silver_table(f"{spec.bronze_table}_quarantine")


def _silver_rows_for_guard(store: TableStore, spec: LoadSpec) -> DataFrame | None:
    name = store.qualify_target(spec.silver_name)
    if not store.exists(name):
        return None
    silver = store.read(name)
    if spec.strategy == "scd2":
        silver = silver.where(F.col("IsCurrent") == 1)
    return silver


def guard(store: TableStore, feed: FeedInput, batch: DataFrame) -> tuple[int, int, bool] | None:
    """(rows_in, already_loaded_rows, passed) against silver, or None without silver."""
    silver = _silver_rows_for_guard(store, feed.spec)
    if silver is None:
        return None
    r = replay_report(batch, silver, feed.spec.keys, feed.business).collect()[0]
    return int(r["rows_in"]), int(r["already_loaded_rows"]), bool(r["passed"])


def archive_bronze(store: TableStore, feed: FeedInput, root: str, day: dt.date) -> tuple[str, int]:
    """Append the rows bronze holds to the archive folder of ``day``; the row count
    is observed during the write."""
    name = store.bronze_table(feed.spec.bronze_table)
    path = archive_folder(feed.spec.bronze_table, day)
    if not store.exists(name):
        return path, 0
    obs = Observation(f"archive_{unique_suffix()}")
    archive(store.read(name).observe(obs, F.count(F.lit(1)).alias("n")), root, feed.spec.bronze_table, day)
    return path, int(obs.get["n"])


def gate_reports(feeds: Sequence[FeedInput]) -> dict[tuple[str, dt.date], dict]:
    """Key gate reports of every batch of every feed: one pass per feed."""
    with ThreadPoolExecutor(max_workers=max(1, len(feeds))) as pool:
        found = pool.map(lambda f: key_report(f.batches, f.spec.keys, by=["batch_date"]).collect(), feeds)
        return {(f.spec.bronze_table, r["batch_date"]): r.asDict() for f, rows in zip(feeds, found, strict=True) for r in rows}


def run_daily(
    spark: SparkSession,
    store: TableStore,
    feeds: Sequence[FeedInput],
    archive_root: str,
    *,
    mode: str = "gate",
    days: Sequence[dt.date] | None = None,
    parallel: int = 4,
    log: StageLog | None = None,
) -> list[DayReport]:
    """Run the daily load over ``days`` (default: every batch date of any feed).

    Up to ``parallel`` feeds land at once within a day; days run in order.
    """
    if mode not in ("gate", "quarantine", "clean"):
        raise ValueError(f"unknown mode {mode!r}")
    if days is None:
        found: set[dt.date] = set()
        for f in feeds:
            found.update(r[0] for r in f.batches.select("batch_date").distinct().collect())
        days = sorted(found)
    gates = gate_reports(feeds)
    reports: list[DayReport] = []
    for day in days:
        reports.extend(run_day(spark, store, feeds, archive_root, day, mode=mode, gates=gates, parallel=parallel, log=log))
    return reports


def run_day(
    spark: SparkSession,
    store: TableStore,
    feeds: Sequence[FeedInput],
    archive_root: str,
    day: dt.date,
    *,
    mode: str = "gate",
    gates: dict[tuple[str, dt.date], dict] | None = None,
    parallel: int = 4,
    log: StageLog | None = None,
) -> list[DayReport]:
    """One day of the daily load for every feed; see the module docstring."""
    batches = {f.spec.bronze_table: f.batch(day) for f in feeds}
    reports = {
        f.spec.bronze_table: DayReport(f.spec.bronze_table, day, archive_path=archive_folder(f.spec.bronze_table, day))
        for f in feeds
    }
    rejected = False
    for f in feeds:
        gate = (gates or {}).get((f.spec.bronze_table, day))
        if gate is None:
            gate = key_report(batches[f.spec.bronze_table], f.spec.keys).collect()[0].asDict()
        rep = reports[f.spec.bronze_table]
        rep.gate, rep.rows_in = gate, int(gate["rows"])
        if mode == "gate" and not gate["passed"]:
            rejected = True
    for f in feeds:
        if rejected:
            break
        if log and log.started(f.spec.bronze_table, day):
            continue
        checked = guard(store, f, batches[f.spec.bronze_table])
        if checked is not None:
            rep = reports[f.spec.bronze_table]
            _, rep.already_loaded_rows, rep.guard_passed = checked
            if not rep.guard_passed:
                rejected = rejected or mode == "gate"
                rep.status = "rejected"
    if rejected:
        for rep in reports.values():
            rep.status = "rejected"
        return [_finish(store, f, reports[f.spec.bronze_table]) for f in feeds]

    def land(f: FeedInput) -> None:
        rep = reports[f.spec.bronze_table]
        if rep.status == "rejected":
            _finish(store, f, rep)
            return

        def stage(name: str, action: Callable[[], dict[str, int]]) -> None:
            counts = log.run(f.spec.bronze_table, day, name, action) if log else action()
            for what, n in counts.items():
                setattr(rep, what, n)

        def set_aside() -> dict[str, int]:
            nonlocal split
            keys, n_rows = repeated.agg(F.count(F.lit(1)), F.coalesce(F.sum("__n"), F.lit(0))).first()
            if keys <= FEW_KEYS:  # they go to the batch's rows, which then need no shuffle
                split = parted(F.broadcast(repeated))
            conflicts = split.conflicts.persist()
            conflicting = conflicts.count()
            few = F.broadcast(conflicts) if conflicting <= FEW_KEYS else conflicts
            obs = Observation(f"quarantine_{unique_suffix()}")
            q = rejected_rows(whole, f.spec.keys, f.business, f.carried, few)
            q = q.withColumn("batch_date", F.lit(day)).observe(obs, F.count(F.lit(1)).alias("n"))
            store.append(quarantine_table(store, f.spec), q)
            conflicts.unpersist()
            rejected = int(obs.get["n"])
            # Of the rows without a key or with a repeated one, one per key without conflict is loadable.
            dropped = int(rep.gate["null_key_rows"]) + n_rows - (keys - conflicting) - rejected
            return {"rows_quarantined": rejected, "repeats_dropped": dropped}

        def replace_bronze() -> dict[str, int]:
            store.replace(store.bronze_table(f.spec.bronze_table), landed)
            return {}

        def merge() -> dict[str, int]:
            done: LoadCounts = load_clean_batch(store, f.spec, clean, RunClock.at_date(day))
            return {"rows_inserted": done.rows_inserted, "rows_updated": done.rows_updated, "silver_rows": done.silver_rows}

        def parted(repeated: DataFrame) -> BatchSplit:
            return split_repeated(whole, f.spec.keys, f.business, f.carried, repeated)

        raw = batches[f.spec.bronze_table]
        split = None
        if mode == "quarantine":
            whole = f.batches.where(F.col("batch_date") == F.lit(day)).drop("batch_date")
            repeated = repeated_keys(whole, f.spec.keys).persist()
            split = parted(repeated)
            stage("validate", set_aside)
            clean = landed = split.clean
        else:
            clean = clean_batch(raw, f.spec.keys, f.business)
            landed = raw
        stage("archive", lambda: {"archived_rows": archive_bronze(store, f, archive_root, day)[1]})
        stage("bronze", replace_bronze)
        if split is not None:  # bronze holds the clean rows now, so they need not be told apart again
            clean = store.read(store.bronze_table(f.spec.bronze_table)).select(*[col(c) for c in f.business])
        stage("silver", merge)
        if split is not None:
            repeated.unpersist()

    # Feeds touch disjoint tables, so their landing runs as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(feeds)))) as pool:
        for done in [pool.submit(land, f) for f in feeds]:
            done.result()
    return [reports[f.spec.bronze_table] for f in feeds]


def _finish(store: TableStore, feed: FeedInput, rep: DayReport) -> DayReport:
    name = store.qualify_target(feed.spec.silver_name)
    rep.silver_rows = store.read(name).count() if store.exists(name) else 0
    return rep
