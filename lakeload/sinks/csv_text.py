"""Exact CSV writing: every value survives a read with the loader's dialect.

Spark's CSV writer cannot tell a NULL from an empty string once every field is
quoted, and does not quote text with leading or trailing spaces, which the
dialect then trims. So each row is formatted as one CSV line with built-in
expressions: text always quoted with doubled inner quotes, NULL as an empty
unquoted field, timestamps to the microsecond in UTC, nested values as
JSON. Lines go out through the text writer; the first line of every output file
is the header, chosen by each row's position within its partition, so no shuffle
is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.columns import col
from lakeload.sources.csv_files import read_csv

_PARTITION_ROW_BITS = (1 << 33) - 1


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def _utc_wall_clock(instant: Column) -> Column:
    """The instant in UTC as text, without going through the session's time zone."""
    seconds = F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000
    start = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return (start + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).cast(T.StringType())


def _field(name: str, dtype: T.DataType) -> Column:
    c = col(name)
    if isinstance(dtype, T.StringType):
        text = _quoted(c)
    elif isinstance(dtype, T.TimestampType):
        text = F.concat(_utc_wall_clock(c), F.lit("Z"))
    elif isinstance(dtype, T.TimestampNTZType):
        text = c.cast(T.StringType())
    elif isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        text = _quoted(F.to_json(c))
    elif isinstance(dtype, T.BinaryType):
        text = F.base64(c)
    else:
        text = c.cast(T.StringType())
    return F.coalesce(text, F.lit(""))


def csv_lines(df: DataFrame, one_header: bool = False) -> DataFrame:
    """One string column ``value``: each row as a CSV line, headers on first rows.

    With ``one_header`` only the very first row has it, so that the files, joined in order, are one CSV file.
    """
    header = ",".join('"' + f.name.replace('"', '""') + '"' for f in df.schema.fields)
    line = F.concat_ws(",", *[_field(f.name, f.dataType) for f in df.schema.fields])
    if len(df.columns) == 1:  # an empty line would be no row at all; readers drop the second field
        line = F.when(col(df.columns[0]).isNull(), F.lit(",")).otherwise(line)
    row = F.monotonically_increasing_id()
    first = (row if one_header else row.bitwiseAND(F.lit(_PARTITION_ROW_BITS))) == 0
    return df.select(
        F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value")
    )


def write_csv(df: DataFrame, path: str, mode: str = "append", compression: str = "none", one_header: bool = False) -> None:
    """Write ``df`` as headed CSV files under ``path`` (appending keeps earlier files); ``one_header``: see ``csv_lines``."""
    # One file per task: the header stands in the first row of a task.
    csv_lines(df, one_header).write.mode(mode).option("lineSep", "\n").option("maxRecordsPerFile", 0).option("compression", compression).text(path)


def text_schema(schema: T.StructType) -> T.StructType:
    """The schema to read written files with: nested and binary columns as text."""
    fields = []
    for f in schema.fields:
        nested = isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))
        fields.append(T.StructField(f.name, T.StringType() if nested else f.dataType, True))
    return T.StructType(fields)


def restore_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Undo the text encoding of nested and binary columns."""
    out = []
    for f in schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.from_json(c, f.dataType)
        elif isinstance(f.dataType, T.BinaryType):
            c = F.unbase64(c)
        out.append(c.alias(f.name))
    extra = [col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*out, *extra)


def read_written_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``write_csv`` back with their original schema."""
    return restore_types(read_csv(spark, path, text_schema(schema)), schema)
