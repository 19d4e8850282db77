"""Short codes for vectors: each is cut into parts, and each part is replaced by its nearest codebook entry.

The nearest entry is found by equal-average search. Entries are sorted by the sum of their components. From a part's own
sum the search moves outwards, since a gap g between two sums of d components means a squared distance of g * g / d
at least. It ends once that exceeds the best distance found. All arithmetic is on whole numbers, so codes are the same on
every cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from lakeload.llm.storage import saved

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
_ID, _VALUES = "__id", "__values"


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of `entries` to each row, and the squared distance; ties go to the lower index."""
    sums = entries.sum(1)
    order = np.argsort(sums, kind="stable")
    sums, last = sums[order], len(entries) - 1
    best, index = np.full(len(rows), -1), np.zeros(len(rows), np.int64)
    own = rows.sum(1)
    above = np.searchsorted(sums, own)
    below = above - 1
    left = np.arange(len(rows))
    while len(left):
        gap_below = np.where(below >= 0, own - sums[np.maximum(below, 0)], np.iinfo(np.int64).max)
        gap_above = np.where(above <= last, sums[np.minimum(above, last)] - own, np.iinfo(np.int64).max)
        down = gap_below <= gap_above
        gap = np.minimum(gap_below, gap_above)
        some = gap < np.iinfo(np.int64).max
        gap[~some] = 0
        on = some & ((best[left] < 0) | (gap * gap <= best[left] * rows.shape[1]))
        left, own, above, below, down = left[on], own[on], above[on], below[on], down[on]
        entry = order[np.where(down, below, above)]
        distance = np.square(rows[left] - entries[entry]).sum(1)
        nearer = (best[left] < 0) | (distance < best[left]) | ((distance == best[left]) & (entry < index[left]))
        best[left[nearer]], index[left[nearer]] = distance[nearer], entry[nearer]
        below, above = below - down, above + ~down
    return index, best


def whole_vectors(vectors: DataFrame, vector: str, id_: str, parts: int = PARTS, scale: int = SCALE) -> tuple[DataFrame, int]:
    """The usable vectors as whole numbers floor(scale * x), written once, and the length of a part.

    Left out are nulls, vectors with a null or non-finite component, vectors whose length differs from that of the smallest
    id, and components so large that squared distances would not fit 64 bits.
    """
    usable = vectors.where(F.expr(f"`{vector}` is not null and forall(`{vector}`, x -> x is not null and abs(double(x)) < double('inf'))"))
    first = usable.orderBy(F.col(f"`{id_}`").asc_nulls_last(), F.size(f"`{vector}`")).select(F.size(f"`{vector}`")).first()
    length = (first[0] if first else 0) // parts
    if first and (first[0] % parts or not length):
        raise ValueError(f"vectors of {first[0]} components cannot be cut into {parts} equal parts")
    most = (1 << 30) // max(1, length)
    fitting = usable.where(F.expr(f"size(`{vector}`) = {length * parts} and forall(`{vector}`, x -> abs(double(x)) * {scale} < {most})"))
    values = F.expr(f"transform(`{vector}`, x -> int(floor(double(x) * {scale})))").alias(_VALUES)
    return saved(fitting.select("*", F.col(f"`{id_}`").alias(_ID), values), "vectors"), length


def _parts(batch: pa.RecordBatch, parts: int, length: int) -> np.ndarray:
    return batch.column(_VALUES).flatten().to_numpy().astype(np.int64).reshape(-1, parts, length)


def fit_codebooks(whole: DataFrame, length: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after `rounds` of assigning all parts and averaging what each entry got.

    They start from the vectors with the smallest ids, fewer than `entries` if there are no more. An entry that no part
    chose stays. Tasks add up their own parts; a round brings one figure per component and entry to the driver.
    """
    start = whole.orderBy(F.col(_ID).asc_nulls_last(), _VALUES).limit(entries).select(_VALUES).toArrow().to_batches()
    books = np.concatenate([np.zeros((0, parts, length), np.int64), *(_parts(b, parts, length) for b in start)]).swapaxes(0, 1)

    def added(books: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], length + 1), np.int64)
            for batch in batches:
                rows = _parts(batch, parts, length)
                for part in range(parts):
                    index, _ = nearest(rows[:, part], books[part])
                    np.add.at(total[part], index, np.pad(rows[:, part], ((0, 0), (0, 1)), constant_values=1))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.reshape(-1))], names=["place", "total"])

        return run

    for _ in range(rounds if books.size else 0):
        sums = whole.select(_VALUES).mapInArrow(added(books), "place int, total long")
        found = sums.groupBy("place").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).orderBy("place").collect()
        total = np.array([int(r["total"]) for r in found], object).reshape(*books.shape[:2], length + 1)
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books).astype(np.int64)
    return books


def encode(whole: DataFrame, books: np.ndarray, keep: Sequence[str]) -> DataFrame:
    """The columns `keep` with `codes` (an entry's index per part) and `error` (squared distances, summed over parts)."""
    parts, _, length = books.shape
    source = whole.select(*(F.col(f"`{c}`") for c in keep), _VALUES)
    schema = StructType(source.schema.fields[:-1]).add("codes", ArrayType(IntegerType())).add("error", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _parts(batch, parts, length)
            found = [nearest(rows[:, part], books[part]) for part in range(parts)]
            codes = np.stack([index for index, _ in found], 1).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * parts, pa.array(codes.reshape(-1)))
            error = pa.array(np.sum([distance for _, distance in found], 0))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, error], names=schema.names)

    return source.mapInArrow(run, schema)


def compress_vectors(vectors: DataFrame, vector: str = "embedding", id_: str = "vec_id", keep: Sequence[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors (see `whole_vectors` for those left out), and the codebooks they refer to.

    Other columns stay, all of them or those in `keep`; columns named `codes` or `error` are replaced. Repeated rows stay and count
    each time. Without a usable vector the result is empty.
    """
    kept = [c for c in (vectors.columns if keep is None else keep) if c not in ("codes", "error")]
    whole, length = whole_vectors(vectors, vector, id_)
    books = fit_codebooks(whole, length)
    return encode(whole, books, kept), books
