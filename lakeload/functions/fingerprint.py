"""Row fingerprints for cheap, NULL-aware row matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeload.functions.columns import col


def row_fingerprint(names: Sequence[str]) -> Column:
    """64-bit hash of the named columns that tells NULL apart from any value.

    Each value is hashed together with its NULL flag, so ('a', NULL) and
    (NULL, 'a') hash differently. Equal rows always share a fingerprint; unequal
    rows share one with probability about 2^-64 per pair.
    """
    return F.xxhash64(*[F.struct(col(c).isNull(), col(c)) for c in names])


def table_checksum(df) -> tuple[int, int]:
    """(rows, sum of row fingerprints): equal for equal multisets of rows.

    The sum is taken as an exact decimal, so it never overflows; comparing two
    checksums costs one aggregate per table and no shuffle of rows.
    """
    fp = row_fingerprint(df.columns).cast("decimal(38,0)")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(fp), F.lit(0)).alias("s")).collect()[0]
    return int(r["n"]), int(r["s"])
