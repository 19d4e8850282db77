"""Remove long passages that occur more than once in the corpus, with an FM-index per shard.

A passage is a window of consecutive words. Each window is named by the lowest hash among its short word runs, its
anchor. Neighbouring windows mostly share theirs and are cut out together, as a strip of text. Equal windows have
equal anchors, so all places where a window can repeat lie in the shard of its anchor, and strips
with an anchor found nowhere else need no search. Equal strips are counted, not searched. For
the others, backward search over the shard's index finds how far the words before each place
also occur elsewhere, and windows matched in full are repeated. An anchor with more text around it than one
index should hold is not searched: the windows there are dealt out and counted by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm import textbytes as tb
from lakeload.llm.fmindex import FMIndex
from lakeload.llm.storage import saved, text_key

ANCHOR_WORDS = 8
#: Words that one index holds, about.
SHARD_WORDS = 1 << 18

_SPACE = tb.is_space()
_VALUES = tb.byte_values(fold_case=False)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every `width` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def strips(texts: pa.Array, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, first word, number of words, anchor and hash of each strip."""
    width = min(ANCHOR_WORDS, window)
    for block in tb.blocks(texts):
        words = tb.find_words(block, _SPACE)
        start, _, first = tb.spans(words.first, window, whole_if_shorter=False)
        if not len(start):
            continue
        runs = tb.Runs(tb.word_hashes(block, words, _VALUES))
        at = np.arange(len(words.start) - width + 1)
        short = runs.hash(at, at + width)
        places = np.uint64((1 << 28) - 1)
        anchor = (_lowest((short & ~places) | at.astype(np.uint64), window - width + 1)[start] & places).astype(np.int64)
        row = np.repeat(np.arange(block.rows), np.diff(first))
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
        last = np.concatenate([new[1:], [len(start)]]) - 1
        a, b = start[new], start[last] + window
        yield block.first_row + row[new], a - words.first[row[new]], b - a, short[anchor[new]].astype(np.int64), runs.hash(a, b).astype(np.int64)


def _strip_table(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, size, anchor, content in strips(batch.column("text"), window):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), batch.column("text_key").take(pa.array(row)),
                     pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(anchor), pa.array(content)],
                    names=["doc_id", "text_key", "start", "size", "anchor", "content"],
                )

    return docs.mapInArrow(run, "doc_id long, text_key long, start int, size int, anchor long, content long")


def _cut(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The words of strips, each as a 32-bit number: shard, anchor, content, copies, words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            lists = batch.column("strips").to_pylist()
            for block in tb.blocks(batch.column("text")):
                words = tb.find_words(block, _SPACE)
                number = (tb.word_hashes(block, words, _VALUES) >> np.uint64(32)).astype("<u4")
                for i in range(block.rows):
                    for s in lists[block.first_row + i]:
                        a = words.first[i] + s["start"]
                        out.append((s["anchor"], s["content"], s["copies"], number[a : a + s["size"]].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["anchor", "content", "copies", "words"])

    places = wanted.groupBy("place.doc_id", "place.text_key").agg(
        F.collect_list(F.struct("anchor", "content", "copies", "place.start", "place.size")).alias("strips")
    )
    texts = docs.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"), "text").dropDuplicates(["d", "k"])
    joined = places.join(texts, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
    return joined.select("text", "strips").mapInArrow(run, "anchor long, content long, copies long, words binary")


def repeated_windows(parts: list[np.ndarray], searched: np.ndarray, window: int) -> list[list[tuple[int, int]]]:
    """For each part that is `searched`, the word ranges covered by windows that occur twice or more in all parts."""
    _, symbols = np.unique(np.concatenate(parts), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    # Zeros between the parts and at both ends, so that no match runs from one into the next.
    joined = np.zeros(len(symbols) + len(parts) + 1, np.int64)
    begin = bounds[:-1] + np.arange(1, len(parts) + 1)
    joined[np.arange(len(symbols)) + np.repeat(np.arange(1, len(parts) + 1), np.diff(bounds))] = symbols + 1
    index = FMIndex(joined)
    count = np.where(searched, np.maximum(np.diff(bounds) - window + 1, 0), 0)
    first = np.concatenate([[0], np.cumsum(count)])
    ends = np.arange(first[-1]) - np.repeat(first[:-1], count) + np.repeat(begin, count) + window
    full = index.matching_lengths(joined, ends, window) >= window
    out: list[list[tuple[int, int]]] = []
    for i in range(len(parts)):
        ranges: list[tuple[int, int]] = []
        for a in np.flatnonzero(full[first[i] : first[i + 1]]).tolist():
            if ranges and a <= ranges[-1][1]:
                ranges[-1] = (ranges[-1][0], a + window)
            else:
                ranges.append((a, a + window))
        out.append(ranges)
    return out


def _search(cut: DataFrame, window: int) -> DataFrame:
    """Per strip that has no copy, the ranges of its repeated words: anchor, content, ranges."""

    def run(table: pa.Table) -> pa.Table:
        copies = table["copies"].to_numpy()
        parts = [np.frombuffer(w, "<u4") for w in table["words"].to_pylist()]
        ranges = repeated_windows(parts, copies == 1, window)
        kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
        listed = pa.array([[{"a": a, "b": b} for a, b in r] for r in ranges], kind)
        return pa.table({"anchor": table["anchor"], "content": table["content"], "ranges": listed}).filter(pa.array([bool(r) for r in ranges]))

    return cut.groupBy("shard").applyInArrow(run, "anchor long, content long, ranges array<struct<a: int, b: int>>")


def _count_windows(cut: DataFrame, window: int) -> DataFrame:
    """The same as `_search`, by counting each window's hash: no task holds all the text around an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, words in enumerate(batch.column("words")):
                number = np.frombuffer(words.as_py(), "<u4").astype(np.uint64)
                at = np.arange(len(number) - window + 1)
                hashes = tb.Runs(tb.mix(number + np.uint64(1))).hash(at, at + window).astype(np.int64)
                same = [batch.column(c).take(pa.array(np.full(len(at), i))) for c in ("anchor", "content", "copies")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(at.astype(np.int32)), pa.array(hashes)], names=["anchor", "content", "copies", "a", "hash"])

    windows = saved(cut.mapInArrow(run, "anchor long, content long, copies long, a int, hash long"), "windows")
    repeated = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    found = windows.where("copies = 1").join(repeated, "hash", "left_semi")
    return found.groupBy("anchor", "content").agg(F.collect_list(F.struct("a", (F.col("a") + window).alias("b"))).alias("ranges"))


def remove_repeated(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a window of `window` words that also starts anywhere else, in any document.

    `docs` has doc_id and text; words are parted by ASCII white space. Returns a row per row of `docs`: doc_id, n_words,
    n_removed and kept (the words left, joined by blanks). All copies of a window go, the first one too. Null and empty
    texts have no words. A repeated row counts as another document.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    table = saved(_strip_table(keyed, window), "strips")
    contents = table.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "size")).alias("place")
    )
    around = Window.partitionBy("anchor")
    shared = saved(
        contents.withColumn("places", F.sum("copies").over(around)).withColumn("single", F.min("copies").over(around))
        .withColumn("around", F.sum("place.size").over(around)).where("places > 1"), "shared-strips"
    )
    large = F.col("around") > SHARD_WORDS
    searched = shared.where("single = 1")
    held, apart = searched.agg(F.sum(F.when(~large, F.col("place.size"))), F.count_if(large)).first()
    shards = max(1, -(-(held or 0) // SHARD_WORDS))
    cut = _cut(searched.where(~large), keyed).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    whole = F.expr("array(struct(0 as a, place.size as b))")
    ranges = shared.where("copies > 1").select("anchor", "content", whole.alias("ranges")).unionByName(_search(cut, window))
    if apart:
        ranges = ranges.unionByName(_count_windows(_cut(searched.where(large), keyed), window))
    ranges = saved(ranges, "repeated-strips")
    spans = (
        table.join(ranges, ["anchor", "content"])
        .select("doc_id", "text_key", "start", F.inline("ranges"))
        .select("doc_id", "text_key", F.struct((F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b")).alias("b")).alias("span"))
        .groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("k"))
        .agg(F.collect_set("span").alias("spans"))
    )
    joined = keyed.join(spans, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, removed, kept = [], [], []
            for text, spans_ in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                words = (text.as_py() or "").encode().split()
                size.append(len(words))
                if spans_:
                    left, at = [], 0
                    for s in sorted(spans_, key=lambda s: s["a"]):
                        left += words[at : max(at, s["a"])]
                        at = max(at, s["b"])
                    words = left + words[at:]
                removed.append(size[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return joined.select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")
