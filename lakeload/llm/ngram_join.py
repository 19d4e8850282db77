"""Groups of documents with similar sets of word n-grams, by an exact join.

Two sets whose intersection has at least `percent` hundredths of their union share most of their n-grams, so most documents can be
ruled out early. First, each set shows its smallest n-grams by hash, so many that similar sets must have several
of them in common. Sets with enough such matches are counted in full: n-grams that no other set holds don't help, and a set with too few
of the others has no partner. What remains is brought together by its rarest n-grams, and T-occurrence search finds the links.
No step drops a similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.components import connected_components
from lakeload.llm.neardup import shingle_sets
from lakeload.llm.overlap import joining_links
from lakeload.llm.storage import likely_in, row_key, saved, text_key

#: n-grams that one task compares. A larger region is cut into blocks, and each pair of blocks is a task.
BLOCK_GRAMS = 1 << 21


def _least(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many n-grams a set of n must share with a similar one."""
    return -(-n * percent // 100)


def _shown(n: int | np.ndarray) -> int | np.ndarray:
    """How many matches a set of n can count on among the n-grams it shows."""
    return np.maximum(1, n // 10)


def _sets(docs: DataFrame, width: int, percent: int | None) -> DataFrame:
    """doc_id, text_key, n_shingles, set_id (null for no words) and grams: all, or with `percent` the ones to show."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, bounds in shingle_sets(batch.column("text"), width):
                size = np.diff(bounds)
                full = np.flatnonzero(size)
                set_id = np.zeros(len(size), np.uint64)
                spread = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                set_id[full] = np.add.reduceat(spread ^ (spread >> np.uint64(32)), bounds[full]) if len(full) else 0
                taken = size if percent is None else np.where(size > 0, size - _least(size, percent) + _shown(size), 0)
                end = np.concatenate([[0], np.cumsum(taken)])
                grams = hashes[np.arange(end[-1]) + np.repeat(bounds[:-1] - end[:-1], taken)].astype(np.int64)
                rows = batch.slice(row, len(size))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        rows.column("text_key"),
                        pa.array(size, pa.int64()),
                        pa.array(set_id.astype(np.int64), mask=size == 0),
                        pa.ListArray.from_arrays(pa.array(end.astype(np.int32)), pa.array(grams)),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "set_id", "grams"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, n_shingles long, set_id long, grams array<long>")


def _held_elsewhere(grams: DataFrame) -> DataFrame:
    """The n-grams that different sets hold, and on how many rows. Rows: set_id, gram."""
    found = grams.groupBy("gram").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"), F.count("*").alias("rows"))
    return found.where("a != b").select("gram", "rows")


def _candidates(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Sets that may have a partner: set_id, n_shingles and grams, the n-grams that other sets hold too, rarest first."""
    shown = sets.select("set_id", F.explode("grams").alias("gram"))
    matches = shown.join(_held_elsewhere(shown).select("gram"), "gram").groupBy("set_id").agg(F.count("*").alias("matches"))
    enough = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n_shingles") * percent / 100) / 10))
    asked = saved(sets.join(matches, "set_id").where(F.col("matches") >= enough).select("set_id", "row"), "matched_sets")
    texts = likely_in(docs.select("doc_id", "text"), row_key("doc_id", text_key()), asked, row_key("row.doc_id", "row.text_key"))
    full = _sets(texts, width, None).join(asked.select("set_id"), "set_id").select("set_id", "n_shingles", "grams")
    full = saved(full, "full_sets")
    grams = full.select("set_id", "n_shingles", F.explode("grams").alias("gram"))
    shared = grams.join(_held_elsewhere(grams), "gram").groupBy("set_id", "n_shingles")
    held = shared.agg(F.array_sort(F.collect_set(F.struct("rows", "gram"))).alias("held"))
    held = held.where(F.size("held") * 100 >= F.col("n_shingles") * percent)
    return saved(held.select("set_id", "n_shingles", F.col("held.gram").alias("grams")), "candidates")


def _region_links(found: DataFrame, percent: int) -> DataFrame:
    """Links between sets, task by task. Rows: task, set_id, n_shingles, grams."""

    def run(table: pa.Table) -> pa.Table:
        set_id, sizes = table["set_id"].to_numpy(), table["n_shingles"].to_numpy()
        lists = table["grams"].combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        links = np.array(joining_links(lists.flatten().to_numpy(), bounds, sizes, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": set_id[links[:, 0]], "b": set_id[links[:, 1]]})

    return found.groupBy("task").applyInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `width`-word n-grams are similar, directly or through others.

    `docs` has doc_id and text; other columns are ignored. Two sets link if their intersection has at least `percent` hundredths of
    their union; A-Z count as a-z. Returns a row per document: doc_id, n_shingles (the set's size) and component_id, the smallest
    doc_id it reaches, itself included. A text with fewer words than an n-gram is one n-gram. Null texts
    and those without words link with nothing. Rows without doc_id are compared too and take the smallest doc_id of their group.
    Equal sets are one set, however many documents have them.
    """
    rows = saved(_sets(docs, width, percent), "shown_grams")
    sets = rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"),
        F.min(F.struct("doc_id", "text_key")).alias("row"),
        F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("grams").alias("grams"),
    )
    sets = saved(sets, "distinct_sets")
    held = _candidates(docs, sets, width, percent)

    least = F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    rarest = held.select("set_id", F.explode(F.slice("grams", F.lit(1), F.size("grams") - least + 1)).alias("gram"))
    meeting = rarest.join(rarest.groupBy("gram").agg(F.min("set_id").alias("low")), "gram").where("set_id != low")
    regions = connected_components(meeting.select(F.col("set_id").alias("a"), F.col("low").alias("b")))
    region_of = regions.select(F.col("node").alias("set_id"), F.col("root").alias("region"))
    region_of = region_of.unionByName(region_of.select(F.col("region").alias("set_id"), "region").distinct())
    members = saved(held.join(region_of, "set_id"), "regions")

    size = members.groupBy("region").agg(F.sum(F.size("grams")).alias("size"))
    total = members.agg(F.sum(F.size("grams"))).first()[0] or 0
    tasks = max(1, -(-16 * total // BLOCK_GRAMS))
    dealt = members.join(size, "region").withColumn("blocks", F.ceil(F.col("size") / BLOCK_GRAMS).cast("int"))
    dealt = dealt.withColumn("side", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    pairs = dealt.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("region"), F.lit(tasks)).cast("string")).otherwise(
        F.concat_ws(":", "region", F.least("side", "partner"), F.greatest("side", "partner"))
    )
    links = _region_links(pairs.select(task.alias("task"), "set_id", "n_shingles", "grams"), percent)

    roots = connected_components(links).select(F.col("node").alias("set_id"), "root")
    joined = sets.select("set_id", "doc_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = joined.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = saved(joined.join(smallest, "root").select("set_id", "component_id"), "components")
    reached = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.drop("grams").join(component, "set_id", "left").select("doc_id", "n_shingles", reached.alias("component_id"))
