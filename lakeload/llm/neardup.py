"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A text is the set of its word shingles. Its signature is SYMBOLS MinHash values cut to 16 bits; two texts
agree in each with the chance of their Jaccard similarity. The signature is split into chunks. By the
pigeonhole principle, two signatures that differ in at most CHUNKS * (ERRORS + 1) - 1 symbols have a chunk with
at most ERRORS of them, so each chunk is looked up under every way to leave out that many symbols. No
such pair is missed. Texts that meet, directly or through others, form a region, and the full
shingle sets within a region decide which are linked.

With the figures here, two texts of similarity 0.85 fail to meet with a chance below 1 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm import textbytes as tb
from lakeload.llm.components import connected_components
from lakeload.llm.overlap import joining_links, without_singles
from lakeload.llm.storage import likely_in, marked_likely, row_key, saved, text_key

CHUNKS = 8
CHUNK_SYMBOLS = 6
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Shingles that a task compares at a time. Larger regions are cut into blocks, compared pair by pair.
BLOCK_SHINGLES = 1 << 20

_SPACE = tb.is_space()
_VALUES = tb.byte_values(fold_case=True)
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, in blocks: first row, hashes, and the rows' bounds in them."""
    for block in tb.blocks(texts):
        words = tb.find_words(block, _SPACE)
        start, stop, first = tb.spans(words.first, width, whole_if_shorter=True)
        hashes = tb.Runs(tb.word_hashes(block, words, _VALUES)).hash(start, stop)
        sets = [tb.distinct(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        yield block.first_row, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _chunk_keys(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Look-up keys of each non-empty set: every chunk with each one of its symbols left out."""
    parts = np.empty((SYMBOLS, len(begin)), np.uint64)
    for k in range(SYMBOLS):
        lowest = np.minimum.reduceat(tb.mix(hashes * _FACTORS[k]) if k % 8 == 0 else hashes * _FACTORS[k], begin)
        parts[k] = tb.mix((tb.mix(lowest) >> np.uint64(48)) + np.uint64(1)) * _PLACES[k]
    chunks = parts.reshape(CHUNKS, CHUNK_SYMBOLS, -1)
    left_out = chunks.sum(1, dtype=np.uint64)[:, None] - chunks
    return tb.mix(left_out + _PLACES.reshape(CHUNKS, CHUNK_SYMBOLS, 1)).reshape(SYMBOLS, -1).T.astype(np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row: doc_id, text_key, n_shingles, set_id (equal for equal sets, null for none) and keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            size, set_id = np.zeros(n, np.int64), np.zeros(n, np.int64)
            keys = np.zeros((n, SYMBOLS), np.int64)
            for row, hashes, bounds in shingle_sets(batch.column("text"), width):
                own = np.diff(bounds)
                size[row : row + len(own)] = own
                full = np.flatnonzero(own)
                if len(full):
                    begin = bounds[full]
                    total = np.add.reduceat(tb.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), begin)
                    set_id[row + full] = tb.mix(total).astype(np.int64)
                    keys[row + full] = _chunk_keys(hashes, begin)
            offsets = np.concatenate([[0], np.cumsum(np.where(size > 0, SYMBOLS, 0))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[size > 0].reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(size), pa.array(set_id, mask=size == 0), lists],
                names=["doc_id", "text_key", "n_shingles", "set_id", "keys"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, n_shingles long, set_id long, keys array<long>")


def _region_links(region_texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the sets of each region. Rows: task, region, set_id, text."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts, set_id = table["text"].combine_chunks(), table["set_id"].to_numpy()
        region = table["region"].to_numpy()
        sets: list[np.ndarray] = []
        for _, hashes, bounds in shingle_sets(texts, width):
            sets += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        order = np.lexsort((set_id, region))
        found = []
        for rows in np.split(order, np.flatnonzero(np.diff(region[order])) + 1):
            rows = rows[np.concatenate([[True], np.diff(set_id[rows]) != 0])] if len(rows) else rows
            if len(rows) > 1:
                own = [sets[r] for r in rows]
                sizes = np.array([len(s) for s in own])
                items, bounds = without_singles(np.concatenate(own), np.concatenate([[0], np.cumsum(sizes)]))
                found += [(set_id[rows[i]], set_id[rows[j]]) for i, j in joining_links(items, bounds, sizes, percent)]
        a, b = zip(*found, strict=True) if found else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return region_texts.groupBy("task").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `width`-word shingles are similar, directly or through others.

    `docs` has doc_id and text. Two sets are linked if their intersection has at least `percent` hundredths of their
    union; A-Z count as a-z. Returns a row per document: doc_id, text_key, n_shingles, component_id (the smallest doc_id it
    reaches, itself included) and kept (doc_id = component_id). A text with fewer words than a shingle is one
    shingle; one without words is linked with nothing. Rows without doc_id are compared too and take the group's
    smallest doc_id; they are kept only if no row of the group has one.

    Equal sets are one node whatever their number, so a text with very many copies costs one comparison.
    """
    rows = saved(signatures(docs, width), "signatures")
    sets = saved(
        rows.where("set_id is not null")
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("n_shingles"),
            F.min(F.struct("doc_id", "text_key")).alias("row"),
            F.any_value("keys").alias("keys"),
        ),
        "sets",
    )
    keys = sets.select("set_id", F.explode("keys").alias("key"))
    met = keys.groupBy("key").agg(F.min("set_id").alias("other"), F.max("set_id").alias("last")).where("other != last")
    meeting = keys.join(met, "key").where("set_id != other").select("set_id", "other").distinct()
    regions = connected_components(meeting.select(F.col("set_id").alias("a"), F.col("other").alias("b")))
    region_of = regions.select(F.col("node").alias("set_id"), F.col("root").alias("region"))
    region_of = region_of.unionByName(region_of.select(F.col("region").alias("set_id"), "region").distinct())
    members = saved(region_of.join(sets.drop("keys"), "set_id"), "regions")

    total = members.groupBy("region").agg(F.sum("n_shingles").alias("total"))
    blocks = total.select("region", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"), "total")
    tasks = max(1, -(-(members.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES))
    dealt = members.join(blocks, "region").withColumn("side", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner")
    task = F.when(F.col("blocks") == 1, F.concat(F.lit("s"), F.pmod(F.xxhash64("region"), F.lit(tasks)))).otherwise(
        F.concat_ws(":", "region", F.least("side", "partner"), F.greatest("side", "partner"))
    )
    wanted = dealt.select("set_id", "region", "side", "row", "blocks", partner).select(
        F.col("row.doc_id").alias("doc_id"), F.col("row.text_key").alias("text_key"), "set_id", "region", task.alias("task")
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("d"), text_key().alias("k"), "text")
    texts = likely_in(texts, row_key("d", "k"), members, row_key("row.doc_id", "row.text_key"))
    found = wanted.join(texts, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
    links = _region_links(found.select("task", "region", "set_id", "text"), width, percent)
    roots = connected_components(links).select(F.col("node").alias("set_id"), "root")
    joined = sets.select("set_id", "doc_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = joined.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = saved(joined.join(smallest, "root").select("set_id", "component_id"), "components")
    return (
        rows.drop("keys")
        .join(component, "set_id", "left")
        .select(
            "doc_id",
            "text_key",
            "n_shingles",
            F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` with one document of each group of near duplicates: that with the smallest doc_id.

    Of repeated rows of that document one stays. Documents without words all stay.
    """
    found = near_duplicates(docs, width, percent).groupBy("doc_id", "text_key").agg(
        F.any_value("kept").alias("__kept"), (F.count("*") > F.when(F.any_value("n_shingles") > 0, 1)).alias("__again")
    )
    touched = saved(found.where("not __kept or __again"), "dropped_rows").withColumnsRenamed({"doc_id": "__doc", "text_key": "__key"})
    names = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.withColumn("__text", text_key())
    keyed = marked_likely(keyed, row_key("doc_id", "__text"), touched, row_key("__doc", "__key"), "__likely")
    same = F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("__text") == F.col("__key"))
    asked = keyed.where("__likely").join(touched, same, "left").where("coalesce(__kept, true)")
    own = Window.partitionBy("doc_id", "__text").orderBy(F.lit(0))
    once = asked.where("__again").withColumn("__copy", F.row_number().over(own)).where("__copy = 1")
    return keyed.where("not __likely").select(*names).unionByName(asked.where("__again is null or not __again").select(*names)).unionByName(once.select(*names))
