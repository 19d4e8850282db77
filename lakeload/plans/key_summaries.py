"""Small summaries of each batch's keys, from which distinct keys over any range of dates are estimated.

A summary is a HyperLogLog sketch: its size is fixed, and two of them merge into the summary of both batches, so a key that comes
on several days counts once. Old batches are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.columns import all_present, check_columns, col
from lakeload.sinks.tables import TableStore

#: A sketch has 2**PRECISION registers: a standard error of about 0.5 % in at most 32 KB (8-bit registers).
PRECISION = 15


def summaries_table(store: TableStore) -> str:
    return store.silver_table("key_summaries")


def store_key_summaries(
    store: TableStore, name: str, batches: DataFrame, keys: Sequence[str], date_col: str = "batch_date"
) -> None:
    """Add a summary of the key tuples without NULL for each batch date in ``batches``.

    A batch that comes in several deliveries may be added delivery by delivery, or twice: its summaries merge when they are read.
    Rows without a date belong to no batch. A date without a whole key still gets its (empty) summary.
    """
    check_columns(batches, keys)
    # The array form keeps ('a', 'bc') and ('ab', 'c') apart, and JSON keeps every character.
    key = F.when(all_present(keys), F.to_json(F.array(*[col(k).cast("string") for k in keys])))
    summaries = (
        batches.where(col(date_col).isNotNull())
        .groupBy(F.lit(name).alias("bronze_table"), col(date_col).alias("batch_date"))
        .agg(F.hll_sketch_agg(key, PRECISION).alias("summary"))
    )
    store.append(summaries_table(store), summaries)


def distinct_keys_by_range(store: TableStore) -> DataFrame:
    """For each feed and pair of its batch dates, the estimated distinct keys from the first to the last, both included."""
    days = store.read(summaries_table(store)).groupBy("bronze_table", "batch_date").agg(F.hll_union_agg("summary").alias("summary"))
    # Each start merges one day after the other, so a range costs one merge however long it is.
    later = Window.partitionBy("bronze_table", "from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, 0)
    starts = days.select("bronze_table", F.col("batch_date").alias("from_date"))
    ranges = starts.join(days.withColumnRenamed("batch_date", "to_date"), "bronze_table").where("from_date <= to_date")
    return ranges.select(
        "bronze_table",
        "from_date",
        "to_date",
        F.hll_sketch_estimate(F.hll_union_agg("summary").over(later)).cast("double").alias("approx_distinct_keys"),
    )
