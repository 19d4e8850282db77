"""Tables stored in buckets by key, of which a merge replaces only the buckets it changes.

Spark reads such a table already dealt by its key, so a join with a batch moves the batch alone. Each bucket's files lie in a
folder per generation: ``bucket_no=<b>/generation=<g>``. A merge writes the changed buckets as a new generation and then
publishes, in one step, which generation of each bucket counts. Until then readers see the old state, so a merge that dies
leaves files that no reader looks at, and nothing else.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.columns import col
from lakeload.sinks.tables import TableStore

_LAYOUT = ("bucket_no", "generation")


class BucketedTable:
    """The table ``name`` of ``store`` in ``buckets`` buckets by ``keys``.

    ``buckets`` counts when the table is created; choose it so that a bucket fits a task's memory.
    """

    def __init__(self, store: TableStore, name: str, keys: Sequence[str], buckets: int) -> None:
        self.store, self.name, self.keys, self.buckets = store, name, tuple(keys), buckets
        self._published = f"{name}_buckets"

    def exists(self) -> bool:
        return self.store.exists(self._published)

    def bucket(self) -> Column:
        """The bucket of a row: where Spark's own hash partitioning by the keys puts it."""
        return F.pmod(F.hash(*[col(k) for k in self.keys]), F.lit(self.buckets))

    def generations(self) -> dict[int, int]:
        """The generation that counts of each bucket that has rows."""
        return {r["bucket_no"]: r["generation"] for r in self.store.read(self._published).collect()}

    def read(self, only: Sequence[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets. Other buckets' files are not opened."""
        of = defaultdict(list)
        for bucket, generation in self.generations().items():
            if only is None or bucket in set(only):
                of[generation].append(bucket)
        counts = [(F.col("generation") == g) & F.col("bucket_no").isin(found) for g, found in of.items()]
        return self.store.read(self.name).where(reduce(Column.__or__, counts, F.lit(False))).drop(*_LAYOUT)

    def replace(self, rows: DataFrame, buckets: Sequence[int] | None = None) -> None:
        """Make ``rows`` the content of the given buckets, or of the whole table. All others keep their files."""
        before = self.generations() if self.exists() else {}
        generation = 1 + max(before.values(), default=0)
        while self.store.exists(self.name) and not self.store.read(self.name).where(F.col("generation") == generation).isEmpty():
            generation += 1  # left by a merge that did not finish
        database = self.name.rpartition(".")[0]
        self.store.ensure_database(database)
        placed = rows.withColumns({"bucket_no": self.bucket(), "generation": F.lit(generation)})
        writer = placed.write.format("parquet").mode("append").partitionBy(*_LAYOUT).bucketBy(self.buckets, *self.keys)
        writer.option("path", f"{self.store.root}/{database}.db/{self.name.rpartition('.')[2]}").saveAsTable(self.name)
        written = self.store.read(self.name).where(F.col("generation") == generation).select(*_LAYOUT).distinct().collect()
        replaced = set(before) if buckets is None else set(buckets)
        state = {b: g for b, g in before.items() if b not in replaced} | {r["bucket_no"]: r["generation"] for r in written}
        self.store.replace(self._published, self.store.spark.createDataFrame(sorted(state.items()), "bucket_no int, generation int"))
