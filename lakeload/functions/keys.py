"""Key expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeload.functions.columns import col


def glued_key(keys: Sequence[str]) -> Column:
    """Key columns concatenated as text with no separator.

    This is how older merge conditions built one merge key; it is ambiguous, since
    (3, '12') and (31, '2') both give '312'. Merges here join on the columns
    themselves; this expression exists to find such collisions.
    """
    return F.concat(*[col(k).cast("string") for k in keys])


def key_text(name: str) -> Column:
    """A key value as text: integers in plain decimal, strings as given, NULL kept."""
    return col(name).cast("string")
