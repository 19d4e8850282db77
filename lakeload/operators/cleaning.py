"""Per-batch cleaning: one loadable row per key.

A batch is cleaned in three steps: rows with a NULL key column are dropped,
identical rows are kept once, and every row of a key that still holds several
(differing) rows is dropped. Both the clean rows and the rows set aside come from
one aggregation per key, so a hot key is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.columns import all_present, any_null, check_columns, col


def _payload(business: Sequence[str], keys: Sequence[str]) -> list[str]:
    return [c for c in business if c not in keys]


def clean_batch(batch: DataFrame, keys: Sequence[str], business: Sequence[str] | None = None) -> DataFrame:
    """The loadable rows of one batch, projected to ``business`` columns.

    For each non-NULL key the minimum and the maximum of the payload (as one struct)
    are taken; they are equal exactly when every row of the key is identical, and
    then that row is kept.
    """
    business = list(business or batch.columns)
    check_columns(batch, keys)
    if not _payload(business, keys):
        return batch.where(all_present(keys)).select(*[col(c) for c in business]).dropDuplicates()
    return _alone(_per_key(batch, keys, business), keys, business)


def _per_key(batch: DataFrame, keys: Sequence[str], business: Sequence[str]) -> DataFrame:
    """Each non-NULL key with the least and greatest payload of its rows."""
    # Without a payload all rows of a key are identical.
    packed = F.struct(*[col(c) for c in _payload(business, keys)] or [F.lit(0)])
    return batch.where(all_present(keys)).groupBy(*[col(k) for k in keys]).agg(F.min(packed).alias("__lo"), F.max(packed).alias("__hi"))


def _alone(per_key: DataFrame, keys: Sequence[str], business: Sequence[str]) -> DataFrame:
    kept = per_key.where("__lo <=> __hi")
    return kept.select(*[col(c) if c in keys else F.col("__lo").getField(c).alias(c) for c in business])


@dataclass(frozen=True)
class BatchSplit:
    """A batch split into loadable rows and rows set aside.

    ``clean`` holds the loadable rows; ``quarantine`` the distinct rejected rows with a ``reason`` column ('null_key' or
    'conflicting_key'). ``per_key`` has a row for each non-NULL key, and ``conflicts`` the keys in conflict among them: both
    parts come from it, so persist it to group the batch once. From ``split_repeated`` it has only keys on several rows.
    """

    per_key: DataFrame
    conflicts: DataFrame
    clean: DataFrame
    quarantine: DataFrame


def split_batch(
    batch: DataFrame,
    keys: Sequence[str],
    business: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> BatchSplit:
    """Split a batch for quarantine-style loading.

    Identity of rows is judged on ``business`` columns (NULL equal to NULL);
    ``carry`` columns (such as the batch date or source file) ride along with the
    least value and are not part of the comparison.
    """
    business = list(business or [c for c in batch.columns if c not in carry])
    check_columns(batch, keys)
    per_key = _per_key(batch, keys, business)
    conflicts = per_key.where("not (__lo <=> __hi)").select(*[col(k) for k in keys])
    return BatchSplit(per_key, conflicts, _alone(per_key, keys, business), rejected_rows(batch, keys, business, carry, conflicts))


def repeated_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each non-NULL key that stands on several rows of the batch, with their number ``__n``. Only keys are shuffled."""
    return batch.where(all_present(keys)).groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")


def split_repeated(
    batch: DataFrame, keys: Sequence[str], business: Sequence[str], carry: Sequence[str], repeated: DataFrame
) -> BatchSplit:
    """As ``split_batch``, but only rows whose key is in ``repeated`` are grouped and compared; the others pass as they are.

    ``repeated`` comes from ``repeated_keys``. Persist it, and broadcast it if it is small: then no other row is shuffled.
    """
    alone = batch.where(all_present(keys)).join(repeated, list(keys), "left_anti").select(*[col(c) for c in business])
    per_key = _per_key(batch.join(repeated, list(keys), "left_semi"), keys, business)
    conflicts = per_key.where("not (__lo <=> __hi)").select(*[col(k) for k in keys])
    clean = alone.unionByName(_alone(per_key, keys, business))
    return BatchSplit(per_key, conflicts, clean, rejected_rows(batch, keys, business, carry, conflicts))


def rejected_rows(batch: DataFrame, keys: Sequence[str], business: Sequence[str], carry: Sequence[str], conflicts: DataFrame) -> DataFrame:
    """The distinct rows of a batch without a key, or with one of the keys in ``conflicts``, with the ``reason``."""
    null_key = batch.where(any_null(keys)).withColumn("reason", F.lit("null_key"))
    conflicting = batch.join(conflicts, list(keys), "left_semi").withColumn("reason", F.lit("conflicting_key"))
    named = [col(c) for c in (*business, "reason")]
    carried = [F.min(col(c)).alias(c) for c in carry]
    found = null_key.unionByName(conflicting).select(*named, *[col(c) for c in carry])
    distinct = found.groupBy(*named).agg(*carried) if carried else found.distinct()
    return distinct.select(*[col(c) for c in (*business, *carry, "reason")])


def conflicting_keys(batches: DataFrame, keys: Sequence[str], business: Sequence[str], date_col: str = "batch_date") -> DataFrame:
    """The batch date and key of every key whose rows within a batch differ in a ``business`` column.

    Other columns, such as the source file, tell rows apart but make no conflict.
    """
    group = [date_col, *keys]
    packed = F.struct(*[col(c) for c in business if c not in keys])
    per_key = batches.where(all_present(keys)).groupBy(*[col(c) for c in group]).agg((F.min(packed) != F.max(packed)).alias("__conflict"))
    return per_key.where("__conflict").drop("__conflict")


def split_delivered(
    batches: DataFrame, keys: Sequence[str], conflicts: DataFrame, date_col: str = "batch_date"
) -> tuple[DataFrame, DataFrame]:
    """Split the rows of many batches, as they were delivered, into loadable ones and distinct ones to set aside.

    Both keep all columns. The rows set aside have a ``reason``. ``conflicts`` comes from ``conflicting_keys``; write it
    first, so that it is found once and, being small as a rule, goes to the batches' rows instead of these being shuffled.
    """
    group = [date_col, *keys]
    loadable = batches.where(all_present(keys)).join(conflicts, group, "left_anti")
    null_key = batches.where(any_null(keys)).withColumn("reason", F.lit("null_key"))
    conflicting = batches.join(conflicts, group, "left_semi").withColumn("reason", F.lit("conflicting_key"))
    return loadable, null_key.unionByName(conflicting).distinct()
