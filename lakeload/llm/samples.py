"""Draw a bounded training sample from labelled texts of any number."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drawn_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str | None = None) -> pa.Table:
    """At most `most` rows (text, `label`), drawn by the texts' hashes; each text counts once per label.

    `docs` holds text. With a `key`, the label stands in `labels` and belongs to the document with that key;
    without one, `labels` is `docs` itself. Rows without text or label are left out. Only hashes are shuffled and
    sorted. The texts of the drawn rows alone are then fetched, `most` at most, and read by the driver.
    """
    hashed = docs.where(F.col("text").isNotNull()).withColumn("__hash", F.xxhash64("text"))
    if key is None:
        known = hashed.select("__hash", label)
    else:
        known = hashed.select(key, "__hash").join(labels.select(key, label), key).select("__hash", label)
    drawn = known.where(F.col(label).isNotNull()).distinct().orderBy("__hash", label).limit(most)
    return (
        hashed.select("__hash", "text")
        .join(F.broadcast(drawn), "__hash")
        .groupBy("__hash", label)
        .agg(F.min("text").alias("text"))
        .orderBy("__hash", label)
        .select("text", label)
        .toArrow()
    )
