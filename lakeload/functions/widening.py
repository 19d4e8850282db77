"""A common wider type for two column types, and casts to it that lose no value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.columns import col

_WHOLE = (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType())
_DIGITS = (3, 5, 10, 19)


def _as_decimal(dtype: T.DataType) -> T.DecimalType | None:
    if isinstance(dtype, T.DecimalType):
        return dtype
    return T.DecimalType(_DIGITS[_WHOLE.index(dtype)], 0) if dtype in _WHOLE else None


def common_type(one: T.DataType, other: T.DataType) -> T.DataType:
    """The narrowest type that takes the values of both.

    Whole numbers widen to longer ones, to decimals and to double; float widens to double; decimals to one with the more digits on
    either side of the point; a column of NULLs alone takes any type. Other pairs raise ValueError.
    """
    if one.simpleString() == other.simpleString() or isinstance(other, T.NullType):
        return one
    if isinstance(one, T.NullType):
        return other
    if one in _WHOLE and other in _WHOLE:
        return max(one, other, key=_WHOLE.index)
    floating = (T.FloatType(), T.DoubleType())
    if (one in floating and other in (*_WHOLE, *floating)) or (other in floating and one in _WHOLE):
        return T.DoubleType()
    a, b = _as_decimal(one), _as_decimal(other)
    if a and b:
        scale = max(a.scale, b.scale)
        precision = max(a.precision - a.scale, b.precision - b.scale) + scale
        if precision <= 38:
            return T.DecimalType(precision, scale)
    raise ValueError(f"no common type for {one.simpleString()} and {other.simpleString()}")


def widened(value: Column, before: T.DataType, to: T.DataType) -> Column:
    """``value`` as the wider type. A bigint that no double equals raises an error instead of being rounded."""
    if before == to:
        return value
    wide = value.cast(to)
    if isinstance(before, T.LongType) and isinstance(to, T.DoubleType):
        lost = F.raise_error(F.concat(F.lit("no double equals the bigint "), value.cast("string"))).cast(to)
        return F.when(wide.try_cast(before).eqNullSafe(value), wide).otherwise(lost)
    return wide


def with_types(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """``df`` with the columns named in ``types`` widened; the others stay as they are."""
    return df.select(*[widened(col(f.name), f.dataType, types.get(f.name, f.dataType)).alias(f.name) for f in df.schema.fields])
