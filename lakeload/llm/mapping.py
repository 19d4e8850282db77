"""Add columns that numpy code computes from a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_TEXT = "__text"


def with_computed(
    df: DataFrame,
    fields: Sequence[StructField],
    compute: Callable[[pa.RecordBatch, pa.Array], list[pa.Array]],
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns `keep` (all of them by default) and `fields`, computed batch by batch.

    `compute` gets the batch and its text column and returns an array for each field. A column of
    `df` that has the name of a field is replaced. Every row stays, repeated ones too.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias(_TEXT))
    schema = StructType([*(source.schema[c] for c in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(_TEXT)
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, *compute(batch, texts)], names=schema.names)

    return source.mapInArrow(run, schema)
