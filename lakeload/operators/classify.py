"""Key classification of a batch against a target.

One full outer join on the key sorts every key into ``new`` (batch only),
``absent`` (target only), ``changed`` or ``equal``; the strategies, the change
reports and the churn counts all project from this one join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.columns import col
from lakeload.functions.compare import differs


@dataclass(frozen=True)
class Classified:
    """The joined frame and accessors for its target-side and source-side columns."""

    frame: DataFrame
    target_cols: tuple[str, ...]
    source_cols: tuple[str, ...]
    keys: tuple[str, ...]
    payload: tuple[str, ...]

    def t(self, name: str) -> Column:
        return F.col(f"__t{self.target_cols.index(name)}")

    def s(self, name: str) -> Column:
        return F.col(f"__s{self.source_cols.index(name)}")

    def key(self, name: str) -> Column:
        return F.coalesce(self.t(name), self.s(name))

    @property
    def outcome(self) -> Column:
        return F.col("__outcome")

    def changed_columns(self) -> Column:
        """Names of payload columns whose values differ (exact), in payload order."""
        names = [F.when(~self.t(c).eqNullSafe(self.s(c)), F.lit(c)) for c in self.payload]
        if not names:
            return F.array().cast("array<string>")
        return F.filter(F.array(*names), lambda x: x.isNotNull())


def classify(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str] | None = None,
    *,
    null_safe: bool = True,
) -> Classified:
    """Join ``target`` and ``source`` on ``keys`` and label each key.

    ``payload`` defaults to the target's non-key columns that the source also has.
    Keys must be non-NULL on both sides (clean batches guarantee it).
    """
    keys = tuple(keys)
    tcols = tuple(target.columns)
    scols = tuple(source.columns)
    if payload is None:
        payload = [c for c in tcols if c not in keys and c in scols]
    payload = tuple(payload)
    t = target.select(*[col(c).alias(f"__t{i}") for i, c in enumerate(tcols)], F.lit(True).alias("__tp"))
    s = source.select(*[col(c).alias(f"__s{i}") for i, c in enumerate(scols)], F.lit(True).alias("__sp"))
    cond = [F.col(f"__t{tcols.index(k)}") == F.col(f"__s{scols.index(k)}") for k in keys]
    joined = t.join(s, on=cond, how="full_outer")
    tv = [F.col(f"__t{tcols.index(c)}") for c in payload]
    sv = [F.col(f"__s{scols.index(c)}") for c in payload]
    outcome = (
        F.when(F.col("__tp").isNull(), F.lit("new"))
        .when(F.col("__sp").isNull(), F.lit("absent"))
        .when(differs(tv, sv, null_safe), F.lit("changed"))
        .otherwise(F.lit("equal"))
    )
    return Classified(joined.withColumn("__outcome", outcome), tcols, scols, keys, payload)
