"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.session import run_folder

#: Folders of the tables that this process wrote, by the identity of their frames.
_written: dict[int, tuple[weakref.ref, str]] = {}
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the work before
    them, and later reads do not compute the plan again. The folder stays, because the
    returned frame is read lazily; retention of the work folder removes it. The shuffle files
    of the write go as soon as it ends: nothing reads them again, and a chain of such tables would
    otherwise keep them all on the executors' disks until the driver next collects garbage.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[id(table)] = weakref.ref(table, lambda _, key=id(table): _written.pop(key, None)), path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that `saved` returned in this run, once nothing will read it again."""
    _, path = _written.pop(id(table))
    folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def text_key(text: str | Column = "text") -> Column:
    """Tells texts of rows with one doc_id apart, so results find the row they belong to."""
    return F.xxhash64(text)


def marked_likely(df: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column, name: str) -> DataFrame:
    """Add a boolean `name`: true for all rows whose key is among those of `wanted`, and for few others.

    A Bloom filter of fixed size (2**24 bits) goes to every task, so rows that a later join would drop, or let pass
    unchanged, are not shuffled for it. With very many wanted keys more rows are marked, but none is missed.
    """
    words = wanted.select(F.xxhash64(wanted_key).alias("h")).groupBy(F.expr("shiftrightunsigned(h, 46)").alias("__word"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, int(h & 63))")).alias("__bits"))
    asked = df.withColumn("__hash", F.xxhash64(key))
    found = asked.join(F.broadcast(words), F.expr("shiftrightunsigned(__hash, 46)") == F.col("__word"), "left")
    mark = F.expr("coalesce(getbit(__bits, int(__hash & 63)) = 1, false)")
    return found.select(*(F.col(f"`{c}`") for c in df.columns), mark.alias(name))


def likely_in(df: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """The rows of `df` whose key is among those of `wanted`, and few others; see `marked_likely`."""
    return marked_likely(df, key, wanted, wanted_key, "__likely").where("__likely").drop("__likely")


def row_key(doc_id: str = "doc_id", text_key_: str | Column = "text_key") -> Column:
    """One value for a row's doc_id, which may be null, and text_key."""
    return F.struct(F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)), text_key_)
