"""Change predicates between a target row and a source row.

Exact comparison is NULL-safe: NULL equals only NULL, strings compare byte for byte
(case, white space and Unicode form all count) and arrays element by element.
The legacy rule, kept for compatibility, uses plain ``<>`` so a change to or from
NULL is not seen unless another column also changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs_exact(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal only to NULL."""
    if not left:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [~a.eqNullSafe(b) for a, b in zip(left, right)])


def differs_legacy(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when some pair is non-NULL on both sides and unequal."""
    if not left:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.coalesce(a != b, F.lit(False)) for a, b in zip(left, right)])


def equal_exact(left: Sequence[Column], right: Sequence[Column]) -> Column:
    return ~differs_exact(left, right)


def differs(left: Sequence[Column], right: Sequence[Column], null_safe: bool = True) -> Column:
    return differs_exact(left, right) if null_safe else differs_legacy(left, right)
