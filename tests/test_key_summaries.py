"""Distinct keys over ranges of dates, estimated from stored summaries, against exact counts."""

from __future__ import annotations

from lakeload.jobs.common import FEEDS, new_store
from lakeload.jobs.reports import distinct_keys_any_range
from lakeload.plans.key_summaries import distinct_keys_by_range, store_key_summaries


def _exact(batches, keys):
    """Exact distinct keys for each pair of dates, counted in Python."""
    held = {}
    for day, *key in batches.select("batch_date", *keys).collect():
        if day is not None:
            held.setdefault(day, set()).update([tuple(key)] if None not in key else [])
    return {(a, b): len(set().union(*(k for d, k in held.items() if a <= d <= b))) for a in held for b in held if a <= b}


def test_all_ranges_are_close(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {(r.bronze_table, r.from_date, r.to_date): r.approx_distinct_keys for r in distinct_keys_any_range(spark, folder).collect()}
        want = {(f.name, *days): n for f in FEEDS for days, n in _exact(f.batches(spark, folder), f.keys).items()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_keys_compare_exactly(spark):
    # Made-up keys that run into each other when glued together, and a day without any whole key.
    rows = "(1, 'a', 'bc'), (1, 'ab', 'c'), (1, 'a', 'bc '), (2, 'a', 'bc'), (2, 'a', null), (3, null, 'x'), (null, 'y', 'y')"
    batches = spark.sql(f"select date_add(date'2025-01-01', d) as `batch date`, a, b as `b.b` from values {rows} as t(d, a, b)")
    store = new_store(spark, "summaries")
    for _ in range(2):  # a batch added twice counts once
        store_key_summaries(store, "made_up", batches, ["a", "b.b"], "batch date")
    got = {(r.from_date.day, r.to_date.day): round(r.approx_distinct_keys) for r in distinct_keys_by_range(store).collect()}
    assert got == {(2, 2): 3, (2, 3): 3, (2, 4): 3, (3, 3): 1, (3, 4): 1, (4, 4): 0}
