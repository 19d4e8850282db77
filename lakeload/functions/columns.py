"""Quoting and struct helpers for arbitrary column names (spaces, dots)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def any_null(names: Sequence[str]) -> Column:
    """True when at least one of the named columns is NULL."""
    return reduce(lambda a, b: a | b, [col(n).isNull() for n in names])


def all_present(names: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [col(n).isNotNull() for n in names])


def check_columns(df: DataFrame, names: Sequence[str], what: str = "key") -> None:
    """Raise ValueError when a named column is missing (names compare case-sensitively)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} column(s) missing from the batch: {missing}")
